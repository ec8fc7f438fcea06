-- uses: baseline_capacity_forecast
select *, row_number() over (order by round(score, 6) desc, station_id) as rank_no, rank_no <= 4 as recommended
from (
    select station_id, model, max(load_kwh) as peak_kwh, min(load_kwh) as valley_kwh, peak_kwh - valley_kwh as gap_kwh,
           first(forecast_time order by round(load_kwh, 6) desc, step desc) as peak_time,
           first(forecast_time order by round(load_kwh, 6), step desc) as valley_time,
           avg(idle) as avg_idle, coalesce(max(queue), 0) as max_queue, count_if(alert = 'peak')::int as peak_alerts,
           coalesce(avg_idle, -99) - 3 * max_queue - 2 * peak_alerts as score
    from baseline_capacity_forecast
    group by station_id, model
)
