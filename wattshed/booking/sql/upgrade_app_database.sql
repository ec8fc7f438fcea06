-- uses: protect_phone_numbers, release_frozen_funds, default_tariff_upsert, recover_pile_state
with accounts as (
    select user_id, migrated, p.phone, p.phone_masked, coalesce(balance_after - balance_before, 0) as credited,
           if(coalesce(p.phone_masked, '') = '', user_id, min(user_id) over (partition by p.phone_masked))
               as survivor_id,
           coalesce(balance_after, balance, 0) as money, coalesce(len(recharges), 0) as top_ups,
           (select count(*) from app_orders o where o.user_id = app_users.user_id) as order_count,
           (select count(*) from app_reservations r where r.user_id = app_users.user_id) as reservation_count
    from app_users join protect_phone_numbers p using (user_id) left join release_frozen_funds using (user_id)
), survivors as (
    select survivor_id as user_id, first(phone order by accounts.user_id) as phone,
           first(phone_masked order by accounts.user_id) as phone_masked, sum(money)::decimal(18, 2) as balance,
           sum(order_count)::bigint as orders, sum(reservation_count)::bigint as reservations,
           sum(top_ups)::bigint as recharges
    from accounts
    group by survivor_id
)
select user_id, survivor_id, migrated, credited::decimal(18, 2) as credited, s.phone, s.phone_masked, balance, orders,
       reservations, recharges, (select count(*) from default_tariff_upsert) as tariff_rows,
       (select count(*) from recover_pile_state where status_after = 0) as idle_piles
from accounts left join survivors s using (user_id)
