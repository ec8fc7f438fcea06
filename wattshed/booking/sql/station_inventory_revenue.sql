-- uses: piles
with chargers as (
    select s.station_id, s.station_name, count(pile_no)::int as piles,
           (count(*) filter (status = 0))::int as idle_piles,
           (count(*) filter (status = 1))::int as busy_piles, (count(*) filter (status = 2))::int as fault_piles
    from app_stations s left join piles using (station_id)
    group by all
)
select chargers.*, if(piles = 0, 0, 100 * (piles - fault_piles) / piles) as online_pct,
       if(piles = 0, 0, 100 * busy_piles / piles) as occupancy_pct, coalesce(sold, 0) as finished_orders,
       coalesce(earned, 0)::decimal(18, 2) as revenue,
       row_number() over (order by coalesce(earned, 0) desc, station_id) as rank_no
from chargers
left join (select station_id, count(*) as sold, sum(amount) as earned from app_orders where status = 1 group by all)
    using (station_id)
