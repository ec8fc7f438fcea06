-- uses: public_hourly_load, public_model_stations
with hours as (
    select *, case when event_hour < (period_month || '-24')::date then 'train'
                   when event_hour < (period_month || '-28')::date then 'validation' else 'test' end as split
    from public_hourly_load join public_model_stations using (station_id)
), windows as (
    select *, list_reverse(list(load_kwh) over (partition by station_id, period_month order by event_hour
                                                rows between 168 preceding and 1 preceding)) as past,
           list(load_kwh) over (partition by station_id, period_month, split order by event_hour
                                rows between current row and 23 following) as ahead
    from hours
)
select station_id, period_month, event_hour, load_kwh, active_sessions, model_station_id, device_count,
       station_total_power_kw,
       avg_rated_power, past[1] as lag_1, past[2] as lag_2, past[24] as lag_24, past[48] as lag_48,
       past[168] as lag_168,
       list_avg(past[:24]) as mean_24, list_avg(past) as mean_168,
       sin(2 * pi() * hour(event_hour) / 24) as hour_sin, cos(2 * pi() * hour(event_hour) / 24) as hour_cos,
       sin(2 * pi() * dayofweek(event_hour) / 7) as dow_sin, cos(2 * pi() * dayofweek(event_hour) / 7) as dow_cos,
       sin(2 * pi() * month(event_hour) / 12) as month_sin, cos(2 * pi() * month(event_hour) / 12) as month_cos,
       ahead[1] as target_h1, case when len(ahead) >= 6 then list_sum(ahead[:6]) end as target_h6,
       case when len(ahead) = 24 then list_sum(ahead) end as target_h24, split
from windows
where len(past) = 168
