-- uses: clean_orders, site_capacity
select *, case when devices is not null then least(1, duration_min / (devices * 1440)) end as utilization,
       dt = max(dt) over () - 1 as is_operation_date
from (
    select transaction_date as dt, count(*) as orders, sum(total_elec_kwh) as energy_kwh,
           sum(if(isfinite(total_fee), total_fee, 0)) as revenue, sum(duration_seconds / 60) as duration_min,
           (select sum(devices) from site_capacity) as devices
    from clean_orders
    group by transaction_date
)
