-- uses: effective_pile_power
with readings as (
    select station_id, record_time, max(charging_power_kw) as kw
    from feed_snapshots
    where epoch_us(record_time) % 900000000 = 0 and isfinite(charging_power_kw) and charging_power_kw >= 0
    group by all
)
select station_id, record_time - to_minutes(earlier) as window_start, count(*)::int as readings,
       sum(kw) / 4 as load_kwh, capacity_kwh
from (select *, unnest([0, 15, 30, 45]) as earlier from readings)
join effective_pile_power using (station_id)
group by station_id, window_start, capacity_kwh
having round(sum(kw) / 4 / capacity_kwh, 6) > 0.85
