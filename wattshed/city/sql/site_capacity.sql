select station_id, case when isfinite(station_total_power_kw) then station_total_power_kw end as power_kw,
       greatest(1, case when isfinite(charging_gun_num) then charging_gun_num when isfinite(piles_num) then piles_num
           else 1 end) as devices
from public_sites
