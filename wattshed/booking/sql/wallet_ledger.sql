with entries as (
    select user_id, top_up.create_time as entry_time, 1 as kind_no, ref_no, top_up.amount as delta, top_up.balance_after
    from (select user_id, generate_subscripts(recharges, 1) as ref_no, unnest(recharges) as top_up from app_users)
    union all select user_id, coalesce(end_time, start_time), 2, order_id, -amount, null from app_orders
    union all select user_id, coalesce(end_time, start_time), 3, order_id, refund_amount, null from app_orders
)
select user_id, row_number() over so_far as entry_no, entry_time, ['recharge', 'charge', 'refund'][kind_no] as kind,
       ref_no,
       delta::decimal(18, 2) as delta, (sum(delta) over so_far)::decimal(18, 2) as running_balance,
       (balance_after - running_balance)::decimal(18, 2) as recharge_gap,
       case when entry_no = count(*) over (partition by user_id) then (balance - running_balance)::decimal(18, 2) end
           as closing_gap
from entries join app_users using (user_id)
where delta != 0
window so_far as (partition by user_id order by entry_time nulls first, kind_no, ref_no)
