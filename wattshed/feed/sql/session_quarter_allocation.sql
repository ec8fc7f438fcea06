-- uses: accepted_sessions
with shares as (
    select session_id, station_id, record_time,
           date_diff('second', greatest(created, record_time), least(ended, record_time + interval 15 minute))::int
               as overlap_seconds,
           kwh_total::double * overlap_seconds / duration_seconds as allocated_kwh,
           charging_fees::double * overlap_seconds / duration_seconds as allocated_fees
    from (select *, unnest(range(time_bucket(interval 15 minute, created), ended, interval 15 minute)) as record_time
        from accepted_sessions)
)
select *, sum(allocated_kwh) over so_far as running_kwh, sum(allocated_fees) over so_far as running_fees
from shares
window so_far as (partition by session_id order by record_time)
