with kept as (
    select *, count(*) over same_order as copies,
           (charge_start_time::hugeint - (charge_start_time % 1000 + 1000) % 1000) // 1000 as start_micros,
           (charge_end_time::hugeint - (charge_end_time % 1000 + 1000) % 1000) // 1000 as end_micros
    from public_orders
    window same_order as (partition by station_id, pile_id, charge_start_time, charge_end_time, total_elec_kwh,
        total_fee)
    qualify row_number() over (same_order order by rated_gun_power_kw nulls last, transaction_date nulls last) = 1
)
select station_id, pile_id, make_timestamp(start_micros::bigint) as start_ts,
       make_timestamp(end_micros::bigint) as end_ts,
       (floor(end_micros / 1e6) - floor(start_micros / 1e6))::bigint as duration_seconds, total_elec_kwh, total_fee,
       rated_gun_power_kw, transaction_date, strftime(transaction_date, '%Y-%m') as period_month, construction_site,
       copies,
       case when station_id is null or pile_id is null then 'missing_equipment'
            when start_ts is null or end_ts is null then 'invalid_timestamp'
            when duration_seconds not between 1 and 259200 then 'invalid_duration'
            when total_elec_kwh is null or total_elec_kwh <= 0 or total_elec_kwh > 1000 then 'invalid_energy'
            when rated_gun_power_kw is null or rated_gun_power_kw <= 0 or rated_gun_power_kw > 1000
                then 'invalid_rated_power'
            when period_month is null or period_month not in ('2025-01', '2025-07')
                then 'unexpected_period' end as quality_reason
from kept left join public_sites using (station_id)
