-- uses: piles, reservation_spans
with bookings as (
    select * from reservation_spans where has_span and status in (0, 1) and reserve_date = '2026-09-12'
), free as (
    select station_id, pile_no, list(printf('%02d:%02d', slot // 60, slot % 60) order by slot) as slots
    from (select station_id, pile_no, unnest(range(480, 1320, 30)) as slot from piles) p
    where not exists (select 1 from bookings b
        where b.station_id = p.station_id and b.pile_no = p.pile_no and since < slot + 30 and slot < until)
    group by station_id, pile_no
)
select station_id, pile_no, coalesce(spans, []) as booked, coalesce(slots, []) as free_slots,
       len(free_slots)::int as free_count
from piles
left join (select station_id, pile_no, list_sort(list(reserve_start || '-' || reserve_end)) as spans from bookings
    group by all)
    using (station_id, pile_no)
left join free using (station_id, pile_no)
where status is distinct from 2
