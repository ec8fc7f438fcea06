-- uses: piles
with listed as (
    select o.*, station_name, code, row_number() over (partition by user_id order by order_id desc) - 1 as place,
           row_number() over (partition by o.status order by order_id desc) <= 500 as in_admin_list
    from (select *, count(*) over (partition by user_id) as user_orders from app_orders) o
    join piles using (station_id, pile_no)
)
select order_id, user_id, status, station_name, code as pile_code, place // 20 as page_no,
       (place % 20 + 1)::int as row_no,
       (sum(coalesce(energy, 0)) over page)::decimal(18, 3) as page_energy,
       (sum(coalesce(amount, 0)) over page)::decimal(18, 2) as page_amount, user_orders, in_admin_list
from listed
window page as (partition by user_id, place // 20)
