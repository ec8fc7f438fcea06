-- uses: portal_hourly_load
select station_name, event_hour, load_kwh, split, ahead[1] as target_h1,
       case when len(ahead) >= 6 then list_sum(ahead[:6]) end as target_h6,
           case when len(ahead) = 24 then list_sum(ahead) end as target_h24
from (
    select *, list(load_kwh) over (partition by station_name, split order by event_hour rows between current row
               and 23 following) as ahead
    from portal_hourly_load
    where eligible
    qualify row_number() over (partition by station_name order by event_hour) > 168
)
