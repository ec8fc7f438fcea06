select *, case when has_span then try_cast(reserve_start[:2] as int) * 60 + try_cast(reserve_start[4:] as int) end
       as since,
       case when has_span then try_cast(reserve_end[:2] as int) * 60 + try_cast(reserve_end[4:] as int) end as until,
       reserve_date + to_minutes(since) as starts_at, reserve_date + to_minutes(until) as ends_at
from (
    select *, kind = 1 and reserve_date is not null and reserve_start < reserve_end
              and regexp_full_match(reserve_start, '([01]\d|2[0-3]):[0-5]\d|24:00')
              and regexp_full_match(reserve_end, '([01]\d|2[0-3]):[0-5]\d|24:00') as has_span
    from app_reservations
)
