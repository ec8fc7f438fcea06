-- uses: selected_backtest, forecast_residual_intervals
select station_id, model, count(*) as n, avg((actual_kwh between low - 1e-9 and high + 1e-9)::int) as coverage,
       avg((actual_kwh > high + 1e-9)::int) as above_share, avg(high - low) as mean_width_kwh
from (
    select station_id, model, actual_kwh, least(predicted_kwh, greatest(0, predicted_kwh + p10)) as low,
           greatest(predicted_kwh, predicted_kwh + p90) as high
    from selected_backtest join forecast_residual_intervals using (station_id, step, model)
    where split = 'test'
)
group by station_id, model
