-- uses: station_hourly_load, baseline_selection, forecast_residual_intervals, effective_pile_power
with histories as (
    select station_id, device_count, list(load_kwh order by event_hour desc) as past
    from station_hourly_load
    where event_hour <= '2026-09-11 23:00:00'
    group by all
    having max(event_hour) = '2026-09-11 23:00:00' and count(*) >= 168
), loads as (
    select station_id, device_count, step::int as step, coalesce(winner, '8week') as model,
           case coalesce(winner, '8week') when 'hour' then past[1] when 'day' then past[25 - step] when 'week'
               then past[169 - step]
                else list_avg(list_select(past, generate_series(169 - step, 1345 - step, 168))) end as load_kwh
    from (select *, unnest(generate_series(1, 24)) as step from histories)
    left join (select distinct station_id, model as winner from baseline_selection where selected) using (station_id)
), needs as (
    select loads.*, coalesce(p10, 0) as p10, coalesce(p90, 0) as p90, capacity_kwh,
           round(load_kwh / power_kw, 6)::decimal(30, 6) as r
    from loads
    left join forecast_residual_intervals using (station_id, step)
    join effective_pile_power using (station_id)
)
select station_id, step, timestamp '2026-09-11 23:00:00' + to_hours(step) as forecast_time, model, load_kwh,
       least(load_kwh, greatest(0, load_kwh + p10)) as lower_kwh, greatest(load_kwh, load_kwh + p90) as upper_kwh,
       capacity_kwh,
       case when r is not null then greatest(0, device_count - ceil(r))::bigint end as idle,
       case when r is not null then greatest(0, ceil(r) - device_count)::bigint end as queue,
       if(r > 0.85 * device_count, 'peak', 'normal') as alert
from needs
