-- uses: baseline_backtest
with errors as (
    select station_id, split, model, count(*) as n, avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse,
           sum(abs(e)) / nullif(sum(abs(a)), 0) as wmape, avg(2 * abs(e) / greatest(abs(a) + abs(p), 1e-9)) as smape,
           case when var_pop(a) * count(*) >= 1e-9 then 1 - sum(e * e) / (var_pop(a) * count(*)) end as r2
    from (select *, actual_kwh as a, predicted_kwh as p, predicted_kwh - actual_kwh as e from baseline_backtest)
    group by station_id, split, model
), winners as (
    select station_id, first(model order by round(mae, 6), list_position(['hour', 'day', 'week', '8week'], model))
           as winner
    from errors where split = 'validation' group by station_id
)
select errors.*, model = coalesce(winner, '8week') as selected from errors left join winners using (station_id)
