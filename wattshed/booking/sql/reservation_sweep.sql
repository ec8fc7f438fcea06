-- uses: piles, reservation_spans
with marked as (
    select r.*, p.status as pile_status, timestamp '2026-09-11 17:55:00' as now,
           (kind = 0 and r.status = 1 and expire_time <= now) is true as timed_out
    from reservation_spans r left join piles p using (station_id, pile_no)
    where r.status in (0, 1)
), swept as (
    select *, case when timed_out then 'timeout'
                   when kind = 0 and status = 0 and pile_status = 0
                        and row_number() over (partition by station_id, pile_no, kind, status order by reservation_id)
                            <= count_if(timed_out) over (partition by station_id, pile_no) then 'promote'
                   when status = 0 and ends_at + interval 15 minute <= now then 'no_show'
                   when status = 0 and remind_sent = 0 and starts_at > now and starts_at <= now + interval 10 minute
                       then 'remind'
                   else 'none' end as action,
           case when action in ('timeout', 'no_show') then 3 when action = 'promote' then 1
               else status end as status_after
    from marked
)
select reservation_id, action, status_after,
       if(action = 'promote', now + interval 30 second, expire_time) as expire_after,
       if(action = 'remind', 1, remind_sent) as remind_after,
       case when kind = 0 and status_after = 1 then 0
            when kind = 0 and status_after = 0
            then row_number() over (partition by station_id, pile_no, kind,
                status_after order by reservation_id)::int end as queue_position,
       (queue_position > 10) is true as over_limit
from swept
