-- uses: selected_backtest
select station_id, step, model, count(*) as n, quantile_cont(actual_kwh - predicted_kwh, 0.1) as p10,
       quantile_cont(actual_kwh - predicted_kwh, 0.9) as p90
from selected_backtest
where split = 'validation'
group by all
