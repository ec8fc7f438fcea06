-- uses: minute_prices
select order_id, unit_price, price_source, band, (price_snapshot = unit_price) is true as matches_snapshot
from app_orders o join minute_prices p on p.station_id = o.station_id
    and minute = hour(start_time) * 60 + minute(start_time)
