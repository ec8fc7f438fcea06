with cars as (
    select user_id, list(car.plate_number order by coalesce(car.is_default, 0) desc, place desc) as plates
    from (select user_id, generate_subscripts(vehicles, 1) as place, unnest(vehicles) as car from app_users)
    group by user_id
), latest as (
    select user_id, max(order_id) as latest_order_id, first(status order by order_id desc) as latest_status,
           max(order_id) filter (status = 0) as open_order_id
    from app_orders
    group by user_id
)
select user_id, nickname, phone_masked, coalesce(plates, []) as plates, latest_order_id, latest_status, open_order_id
from app_users left join cars using (user_id) left join latest using (user_id)
where regexp_matches(nickname, '[vV][eE][lL]') or regexp_matches(phone_masked, '[vV][eE][lL]')
