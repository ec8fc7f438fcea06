-- uses: public_hourly_load, public_model_stations
select station_id, step::int as step, last_hour + to_hours(step) as forecast_time,
       coalesce(list_avg(list_select(past, generate_series(169 - step, 673 - step, 168))), past[25 - step], past[1])
           as shape_kwh
from (
    select station_id, max(event_hour) as last_hour, list(load_kwh order by event_hour desc) as past,
           unnest(generate_series(1, 24)) as step
    from public_hourly_load join public_model_stations using (station_id)
    where period_month = '2025-07'
    group by station_id
)
