with steps as (
    select step::int as step, timestamp '2026-09-11 17:55:00' + to_hours(step) as forecast_time,
           hour(forecast_time) as h
    from generate_series(1, 24) numbers(step)
), weighted as (
    select steps.*, coalesce(kwh, 0) / 14 as base_kwh,
           base_kwh * if(isodow(forecast_time) >= 6, 1.15, 1)
                    * case when h between 7 and 9 then 1.10 when h between 17 and 20 then 1.20 when h <= 5 then 0.50
                        else 1 end as product
    from steps
    left join (select hour(start_time) as h, sum(energy)::double as kwh from app_orders
               where status = 1 and start_time >= '2026-08-28 17:55:00' group by all) using (h)
), smoothed as (
    select *, (select avg(product) from weighted near
               where abs(near.step - own.step) <= 1 or (own.step = 24 and near.step = 1)) as mean_kwh
    from weighted own
)
select step, forecast_time, base_kwh,
       case when max(mean_kwh) over () > 0.01 then mean_kwh when h <= 5 then 2 when h between 7 and 9 then 22
            when h between 10 and 16 then 14 when h between 17 and 20 then 30 else 8 end as load_kwh,
       max(mean_kwh) over () <= 0.01 as is_default
from smoothed
