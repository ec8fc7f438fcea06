-- uses: load_feature_table, station_hourly_load
with hours as (
    select *, event_hour::date as dt from load_feature_table where split in ('validation', 'test')
    qualify count(*) over (partition by station_id, event_hour::date, split) = 24
), forecasts as (
    select hours.station_id, dt, (hour_of_day + 1)::int as step, unnest(['hour', 'day', 'week', '8week']) as model,
           split,
           hours.load_kwh as actual_kwh, unnest([evening.load_kwh, lag_24, lag_168, baseline_8week]) as predicted_kwh
    from hours join station_hourly_load evening on evening.station_id = hours.station_id
        and evening.event_hour = dt - interval 1 hour
)
select *, split = 'test' and dense_rank() over (partition by station_id, split order by dt desc) <= 7 as recent
from forecasts
