-- uses: split_sessions
with train as (select * from split_sessions where split = 'train'),
overall as (
    select avg(kwh) as overall_kwh, list_sort(list(kwh))[(count(*) + 99) // 100] as low_kwh,
           list_sort(list(kwh))[(99 * count(*) + 99) // 100] as high_kwh
    from train having count(*) > 0
), predictions as (
    select split, kwh as a, low_kwh, high_kwh, unnest(['slot_mean', 'user_mean']) as model,
           unnest([coalesce(slot_kwh, overall_kwh), coalesce(user_kwh, slot_kwh, overall_kwh)]) as unclipped
    from split_sessions
    left join (select slot, avg(kwh) as slot_kwh from train group by slot) using (slot)
    left join (select user_id, avg(kwh) as user_kwh from train group by user_id) using (user_id), overall
    where split != 'train'
)
select split, model, count(*) as n, low_kwh, high_kwh, avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse,
       sum(abs(e)) / nullif(sum(abs(a)), 0) as wmape, avg(2 * abs(e) / greatest(abs(a) + abs(p), 1e-9)) as smape,
       case when var_pop(a) * count(*) >= 1e-9 then 1 - sum(e * e) / (var_pop(a) * count(*)) end as r2
from (select *, least(greatest(unclipped, low_kwh), high_kwh) as p, p - a as e from predictions)
group by split, model, low_kwh, high_kwh
