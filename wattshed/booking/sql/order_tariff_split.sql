-- uses: minute_prices
with spans as (
    select order_id, station_id, energy::double as energy, floor(epoch(start_time))::bigint as since,
           floor(epoch(end_time))::bigint as until
    from app_orders
    where status = 1 and energy is not null and until > since
), minutes as (
    select *, moment // 60 % 1440 as minute, least(until, moment + 60) - greatest(since, moment) as seconds
    from (select *, unnest(range(since // 60 * 60, until, 60)) as moment from spans)
)
select order_id, coalesce(band, -1) as band, sum(seconds)::bigint as band_seconds,
       sum(energy * seconds / (until - since)) as energy_kwh,
       sum(energy * seconds / (until - since) * unit_price) as cost
from minutes join minute_prices using (station_id, minute)
group by 1, 2
