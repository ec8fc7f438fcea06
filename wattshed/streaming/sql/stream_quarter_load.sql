-- uses: typed_sessions
with usable as (
    select distinct session_id, station_id, created, ended, kwh_total, charging_fees
    from typed_sessions
    where session_id is not null and station_id is not null and ended > created and kwh_total >= 0
        and charging_fees >= 0
), shares as (
    select *, date_diff('second', greatest(created, record_time), least(ended, record_time + interval 15 minute))
              / date_diff('second', created, ended) as share
    from (select *, unnest(range(time_bucket(interval 15 minute, created), ended, interval 15 minute)) as record_time
        from usable)
)
select station_id, record_time, sum(kwh_total * share) as load_kwh, sum(charging_fees * share) as revenue,
       count(*) as active_sessions
from shares
group by station_id, record_time
