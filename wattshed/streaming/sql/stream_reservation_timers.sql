-- uses: reservation_spans
select *
from (
    select reservation_id, 'timeout' as notice, user_id, expire_time as due_time from reservation_spans
    where kind = 0 and status = 1
    union all
    select reservation_id, 'no_show', user_id, ends_at + interval 15 minute from reservation_spans where status = 0
    union all
    select reservation_id, 'remind', user_id, starts_at - interval 10 minute from reservation_spans
    where status = 0 and remind_sent = 0
)
where due_time <= (select max(greatest(create_time, assign_time)) from app_reservations)
