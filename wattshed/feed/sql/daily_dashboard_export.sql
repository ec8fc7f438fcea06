-- uses: shared_days, accepted_sessions, accepted_snapshots, accepted_stations, station_day_status
with days as (
    select dt, row_number() over (order by dt desc) as age, sum(charging_fees) as revenue, sum(kwh_total) as energy_kwh,
           count(*) as orders, count(distinct user_id) as users,
           (select sum(last_in_use + last_idle)::bigint from station_day_status s where s.dt = shared_days.dt) as online
    from shared_days join accepted_sessions on created::date = dt
    group by dt
), occupancy as (
    select record_time::date as dt, sum(in_use) as busy, sum(fault) as faulty, sum(in_use + idle + fault) as chargers
    from accepted_snapshots group by all
)
select today.dt as data_day, before.dt as previous_day, today.revenue::decimal(28, 6) as revenue,
       today.energy_kwh::decimal(28, 6) as energy_kwh, today.orders,
       (round(1000 * (today.revenue - before.revenue) / nullif(before.revenue, 0)) / 10)::decimal(28, 1)
           as revenue_change,
       (round(1000 * (today.energy_kwh - before.energy_kwh) / nullif(before.energy_kwh, 0)) / 10)::decimal(28, 1)
           as energy_change,
       (round(1000 * (today.orders - before.orders) / before.orders) / 10)::decimal(28, 1) as orders_change,
       today.online, today.online - before.online as online_delta,
       (select sum(device_count)::bigint from accepted_stations) as devices,
       (round(1000 * busy / chargers) / 10)::decimal(4, 1) as utilization_pct,
       (round(1000 * faulty / chargers) / 10)::decimal(4, 1) as fault_pct,
       (select count(distinct user_id) from accepted_sessions) as total_users, today.users as day_users
from days today
join days before on today.age = 1 and before.age = 2
join occupancy on occupancy.dt = today.dt
