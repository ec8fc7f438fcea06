select user_id, count(*) as held_orders, sum(freeze_amount - coalesce(amount, 0))::decimal(18, 2) as released,
       coalesce(balance, 0)::decimal(18, 2) as balance_before,
       greatest(0, coalesce(balance, 0) + released)::decimal(18, 2) as balance_after
from app_users join app_orders using (user_id)
where app_orders.status = 0 and freeze_amount > 0
group by user_id, balance
