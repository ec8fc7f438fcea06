-- uses: shared_days, accepted_snapshots
with readings as (
    select record_time::date as dt, hour(record_time) as hour_of_day, avg(charging_power_kw) as kw
    from accepted_snapshots
    where record_time::date in (from shared_days)
    group by all
), history as (
    select target.dt, earlier.dt as earlier_dt
    from (from shared_days union all select max(dt) + 1 from shared_days) target
    join shared_days earlier on earlier.dt < target.dt and isodow(earlier.dt) = isodow(target.dt)
    qualify row_number() over (partition by target.dt order by earlier.dt desc) <= 8
), estimates as (
    select history.dt, hour_of_day, avg(kw) as estimate from history join readings on readings.dt = earlier_dt
    group by all
), backtest as (
    select avg(abs(kw - coalesce(estimate, 0)) / kw) as mape,
           greatest(0.10, least(0.28, 1.28 * coalesce(mape, 0.12))) as band
    from readings left join estimates using (dt, hour_of_day)
    where kw > 1 and dt in (from shared_days order by dt desc limit 14) and dt in (select dt from history)
)
select tomorrow.dt as forecast_day, tomorrow.hour_of_day::int as hour_of_day, coalesce(estimate, 0) as predicted_kw,
       predicted_kw * (1 - band) as lower_kw, predicted_kw * (1 + band) as upper_kw, latest.kw as latest_kw, mape,
       (select list_sort(list(kw))[floor(0.95 * count(*))::bigint + 1] from readings) as threshold_kw,
       row_number() over (order by coalesce(estimate, 0) desc, tomorrow.hour_of_day) = 1 as is_peak
from (select max(dt) + 1 as dt, unnest(range(24)) as hour_of_day from shared_days having count(*) > 0) tomorrow
left join estimates on estimates.dt = tomorrow.dt and estimates.hour_of_day = tomorrow.hour_of_day
left join readings latest on latest.dt = tomorrow.dt - 1 and latest.hour_of_day = tomorrow.hour_of_day, backtest
