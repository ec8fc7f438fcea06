-- uses: accepted_stations, accepted_snapshots
with draws as (
    select station_id, list_sort(list(charging_power_kw / in_use)) as draws
    from accepted_snapshots
    where in_use > 0 and charging_power_kw > 0 and record_time <= '2026-09-11 23:00:00'
    group by station_id
)
select station_id, coalesce(len(draws), 0) as samples, draws[(samples + 1) // 2] as power_kw,
       device_count * power_kw as capacity_kwh
from accepted_stations left join draws using (station_id)
