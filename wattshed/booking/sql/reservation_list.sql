-- uses: piles
with queued as (
    select *, if(kind = 0 and status = 0, count(*) filter (kind = 0 and status = 0)
                 over (partition by station_id, pile_no order by reservation_id), 0)::int as queue_position,
           case kind when 0 then 'queue' when 1 then 'appointment' else 'unknown' end as kind_label,
           case status when 0 then 'active' when 1 then 'assigned' when 2 then 'cancelled' when 3 then 'expired'
                when 4 then 'fulfilled' else 'unknown' end as status_label
    from app_reservations
)
select reservation_id, user_id, phone_masked, station_id, station_name, pile_no, code as pile_code, kind_label,
       status_label, create_time, assign_time, expire_time, reserve_date, reserve_start, reserve_end, queue_position,
       row_number() over (order by reservation_id desc) as list_no,
       row_number() over (partition by kind_label, status_label order by reservation_id desc) as group_no,
       row_number() over (order by reservation_id desc) <= 500 as in_admin_list
from queued join app_users using (user_id) join piles using (station_id, pile_no)
