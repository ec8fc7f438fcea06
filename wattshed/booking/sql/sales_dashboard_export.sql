-- uses: piles
select *
from (select coalesce(sum(amount) filter (end_time::date = '2026-09-11'), 0)::decimal(18, 2) as today_revenue,
             coalesce(sum(amount) filter (end_time >= '2026-08-12 17:55:00'), 0)::decimal(18, 2) as month_revenue,
             coalesce(sum(amount), 0)::decimal(18, 2) as total_revenue
      from app_orders where status = 1),
     (select coalesce(list({'dt': dt, 'revenue': revenue} order by dt), []) as daily_revenue
      from (select end_time::date as dt, coalesce(sum(amount), 0)::decimal(18, 2) as revenue
            from app_orders where status = 1 and end_time >= '2026-09-04 17:55:00' group by all)),
     (select count(*) filter (status = 0) as active_orders, count(*) filter (status = 1) as finished_orders,
             coalesce(sum(energy), 0)::decimal(18, 3) as energy_kwh
      from app_orders),
     (select count(*) as stations, avg(price) as mean_price from app_stations),
     (select count(*) as piles, count(*) filter (status = 0) as idle_piles, count(*) filter (status = 1) as busy_piles,
             count(*) filter (status = 2) as fault_piles
      from piles),
     (select count(*) as users, count(*) filter (status = 1) as frozen_users,
         coalesce(sum(balance), 0)::decimal(18, 2) as user_balance
      from app_users)
