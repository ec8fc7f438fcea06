-- uses: reservation_spans
with considered as (select * from reservation_spans where status in (0, 1) and kind in (0, 1))
select a.reservation_id as first_id, b.reservation_id as second_id, station_id, pile_no, kind,
       if(a.has_span and b.has_span and a.reserve_date = b.reserve_date,
          greatest(0, least(a.until, b.until) - greatest(a.since, b.since)), 0) as overlap_minutes,
       a.user_id = b.user_id as same_user
from considered a join considered b using (station_id, pile_no, kind)
where a.reservation_id < b.reservation_id and (overlap_minutes > 0 or same_user)
