-- uses: checked_stations, checked_weather
select 'station' as table_name, station_id, null::date as dt, null::int as weekday, quality_flags, accepted
from checked_stations
union all
select 'weather', null, dt, weekday, quality_flags, accepted from checked_weather
