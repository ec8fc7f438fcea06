with found as (
    select station_id, station_name, price, len(list_filter(piles, lambda pile: pile.status = 0))::int as idle_piles,
           case when isfinite(longitude) and isfinite(latitude) then 2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(latitude - 41.70) / 2), 2)
               + cos(radians(latitude)) * cos(radians(41.70)) * pow(sin(radians(longitude - 123.45) / 2), 2)))) end
                   as distance_km
    from app_stations
    where idle_piles > 0 and (contains(lower(station_name), 'plaza') or contains(lower(address), 'plaza'))
), near as (
    select *, row_number() over (order by round(distance_km, 6) nulls last, station_id) as by_distance from found
)
select *, row_number() over (order by idle_piles desc, by_distance) as by_idle,
       row_number() over (order by price nulls last, by_distance) as by_price
from near
