with accounts as (
    select *, if(coalesce(phone_masked, '') = '', user_id, min(user_id) over (partition by phone_masked)) as survivor,
           (select count(*) from app_orders o where o.user_id = app_users.user_id) as order_count,
           (select count(*) from app_reservations r where r.user_id = app_users.user_id) as reservation_count
    from app_users
)
select survivor as user_id, first(phone_masked order by user_id) as phone_masked,
       first(nickname order by user_id) as nickname,
       list_sort(list(user_id))[2:] as merged_ids, sum(coalesce(balance, 0))::decimal(18, 2) as balance,
       sum(order_count)::bigint as orders, sum(reservation_count)::bigint as reservations,
       sum(coalesce(len(recharges), 0))::bigint as recharges
from accounts
group by survivor
