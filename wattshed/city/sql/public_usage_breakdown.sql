-- uses: clean_orders, public_daily_operation
select section, group_name, count(*) as orders, sum(total_elec_kwh) as energy_kwh, avg(total_elec_kwh) as avg_kwh
from (
    select 'site_type' as section, coalesce(construction_site, 'unknown') as group_name, total_elec_kwh
    from clean_orders where transaction_date = (select dt from public_daily_operation where is_operation_date)
    union all
    select 'time_band', case when hour(start_ts) < 6 then 'night' when hour(start_ts) < 18 then 'day'
           else 'evening' end, total_elec_kwh
    from clean_orders where period_month = '2025-07'
    union all
    select 'day_type', if(isodow(start_ts) >= 6, 'weekend', 'weekday'), total_elec_kwh from clean_orders
)
group by section, group_name
qualify row_number() over (partition by section order by round(sum(total_elec_kwh), 3) desc, group_name) <= 10
