-- uses: checked_stations, checked_weather, checked_sessions, checked_snapshots, clean_bms_readings
select 'station' as table_name, null::bigint as session_id, update_time as dt, quality_flags, accepted
from checked_stations
union all select 'weather', null, dt, quality_flags, accepted from checked_weather
union all select 'session', session_id, created::date, quality_flags, accepted from checked_sessions
union all select 'snapshot', null, record_time::date, quality_flags, accepted from checked_snapshots
union all select 'bms', null, record_time::date, quality_flags, accepted from clean_bms_readings
