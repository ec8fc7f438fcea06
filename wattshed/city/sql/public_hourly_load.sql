-- uses: clean_orders
with spans as (
    select *, time_bucket(interval 1 second, start_ts) as since, time_bucket(interval 1 second, end_ts) as until
    from clean_orders
), busy as (
    select station_id, period_month, event_hour, count(*) as sessions,
           sum(total_elec_kwh * date_diff('second', greatest(since, event_hour),
               least(until, event_hour + interval 1 hour))
               / duration_seconds) as kwh
    from (select *, unnest(range(time_bucket(interval 1 hour, since), until, interval 1 hour)) as event_hour from spans)
    group by all
)
select station_id, period_month, event_hour, coalesce(kwh, 0) as load_kwh, coalesce(sessions, 0) as active_sessions
from (select station_id, period_month, unnest(generate_series(min(event_hour), max(event_hour), interval 1 hour))
    as event_hour
      from busy group by station_id, period_month)
left join busy using (station_id, period_month, event_hour)
