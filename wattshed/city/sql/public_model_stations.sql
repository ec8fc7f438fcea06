-- uses: clean_orders, site_capacity
select station_id, row_number() over (order by station_id) as model_station_id,
       row_number() over (order by session_count desc, station_id) as rank_no, history.* exclude (station_id),
       coalesce(devices, 1) as device_count, greatest(1, coalesce(power_kw, avg_rated_power)) as station_total_power_kw
from (
    select station_id, count(*) as session_count, min(start_ts) as first_session, max(end_ts) as last_session,
           sum(total_elec_kwh) as history_energy_kwh, avg(rated_gun_power_kw) as avg_rated_power
    from clean_orders
    group by station_id
    having count(*) >= 2000 and count(distinct period_month) = 2
) history
left join site_capacity using (station_id)
