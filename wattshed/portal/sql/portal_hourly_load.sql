-- uses: clean_portal_sessions
with spans as (
    select *, least(charging_seconds, total_seconds) as seconds, start_ts + to_seconds(seconds) as until
    from clean_portal_sessions where quality_reason is null
), busy as (
    select station_name, event_hour, count(*) as sessions,
           sum(energy_kwh * date_diff('second', greatest(start_ts, event_hour),
               least(until, event_hour + interval 1 hour)) / seconds) as kwh
    from (select *, unnest(range(date_trunc('hour', start_ts), until, interval 1 hour)) as event_hour from spans)
    group by all
), stations as (
    select station_name, count(*) >= 500 and max(end_ts)::date - min(start_ts)::date >= 365 as eligible from spans
    group by all
)
select station_name, event_hour, coalesce(kwh, 0) as load_kwh, coalesce(sessions, 0) as active_sessions,
       case when event_hour < last_hour - interval 120 day then 'train'
            when event_hour < last_hour - interval 60 day then 'validation' else 'test' end as split, eligible
from (select station_name, max(event_hour) as last_hour,
    unnest(generate_series(min(event_hour), max(event_hour), interval 1 hour)) as event_hour
      from busy group by station_name)
left join busy using (station_name, event_hour)
join stations using (station_name)
