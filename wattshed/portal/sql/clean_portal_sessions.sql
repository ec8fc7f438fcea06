-- uses: parse_portal_lines
select * exclude (readable), date_diff('second', start_ts, end_ts) as total_seconds,
       if(readable, count(*) over (partition by readable, object_id), 1) as copies,
       case when not readable then 'unreadable_line'
            when coalesce(station_name, '') = '' then 'missing_station'
            when start_ts is null or end_ts is null then 'invalid_timestamp'
            when total_seconds not between 1 and 259200 then 'invalid_duration'
            when energy_kwh is null or energy_kwh <= 0 or energy_kwh > 300 then 'invalid_energy'
            when coalesce(charging_seconds, 0) = 0 or charging_seconds > total_seconds + 300
                then 'invalid_charging_time' end as quality_reason
from parse_portal_lines
qualify not readable or line_id = min(line_id) over (partition by readable, object_id)
