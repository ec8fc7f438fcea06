-- uses: accepted_snapshots
with hours as (
    select record_time::date as dt, hour(record_time) as hour_of_day, avg(charging_power_kw) as kw
    from accepted_snapshots
    group by all
)
select dt, list(kw order by hour_of_day) as hourly_kw,
       first(hour_of_day order by round(kw, 6) desc nulls last, hour_of_day)::int as peak_hour, max(kw) as peak_kw
from (select dt, unnest(range(24)) as hour_of_day from (select distinct dt from hours))
left join hours using (dt, hour_of_day)
group by dt
