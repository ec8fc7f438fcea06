-- uses: piles, hour_profile_forecast
with capacity as (
    select station_id, count(pile_no) as n, count(*) filter (status = 0) as idle_now,
           coalesce(sum(power_kw) filter (status is distinct from 2 and isfinite(power_kw) and power_kw > 0), 0) as p
    from app_stations left join piles using (station_id)
    group by station_id
)
select station_id, step, if(p = 0, 0, load_kwh * p / network_kw) as station_kwh,
       if(p = 0, 0, least(n, station_kwh / greatest(p / n, 0.1))) as busy_piles,
       if(p = 0, 0, 0.6 * (n - busy_piles) / n + 0.4 * idle_now / n) as idle_rate
from (select *, sum(p) over () as network_kw from capacity), hour_profile_forecast
