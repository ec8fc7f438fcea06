select reservation_id, user_id, reserve_date, order_id, start_time, if(order_id is null, 0, 4) as status_after
from (
    select *, row_number() over (partition by user_id, station_id, pile_no, reserve_date order by reservation_id)
           as turn
    from app_reservations
    where kind = 1 and status = 0 and reserve_date is not null
)
left join (
    select *, start_time::date as reserve_date,
           row_number() over (partition by user_id, station_id, pile_no, start_time::date order by start_time, order_id)
               as turn
    from app_orders
) using (user_id, station_id, pile_no, reserve_date, turn)
