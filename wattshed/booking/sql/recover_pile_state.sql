-- uses: piles
select station_id, pile_no, p.status as status_before,
       if(p.status = 1 and count(*) filter (o.status = 0) = 0, 0, p.status) as status_after,
       count(*) filter (o.status = 0) as active_orders, count(*) filter (o.status in (1, 4)) as settled_orders,
       coalesce(sum(sim_minutes) filter (o.status in (1, 4)), 0)::bigint as settled_minutes,
       (settled_orders = total_count and settled_minutes = total_duration) is true as counters_match
from piles p left join app_orders o using (station_id, pile_no)
group by station_id, pile_no, p.status, total_count, total_duration
