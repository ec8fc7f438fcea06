-- uses: selected_backtest
with days as (
    select *, actual_kwh as a, predicted_kwh as p, predicted_kwh - actual_kwh as e,
           dense_rank() over (partition by station_id order by dt) as day_no,
           count(*) over (partition by station_id) // 24 as d
    from selected_backtest
    where split = 'test'
)
select station_id, 1 + (day_no > (d + 2) // 3)::int + (day_no > d - d // 3)::int as block_no, model,
       min(dt) as first_day, max(dt) as last_day, count(*) as n, avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse,
       sum(abs(e)) / nullif(sum(abs(a)), 0) as wmape, avg(2 * abs(e) / greatest(abs(a) + abs(p), 1e-9)) as smape,
       case when var_pop(a) * count(*) >= 1e-9 then 1 - sum(e * e) / (var_pop(a) * count(*)) end as r2
from days
group by station_id, block_no, model
