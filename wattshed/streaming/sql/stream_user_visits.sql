with orders as (
    select *, if(end_time >= start_time, end_time, start_time) as finish from app_orders where start_time is not null
), marked as (
    select *, start_time > max(finish) over (partition by user_id order by start_time, order_id
                                             rows between unbounded preceding and 1 preceding) + interval 30 minute
                                                 as opens
    from orders
)
select user_id, min(start_time) as visit_start, max(finish) as visit_end, count(*) as orders,
       sum(coalesce(energy, 0))::decimal(18, 3) as energy_kwh, sum(coalesce(amount, 0))::decimal(18, 2) as amount
from (select *, count(*) filter (opens) over (partition by user_id order by start_time, order_id) as visit_no
    from marked)
group by user_id, visit_no
