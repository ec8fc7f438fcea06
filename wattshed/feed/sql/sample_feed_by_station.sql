with chosen as (select distinct station_id from feed_stations where station_id is not null order by station_id limit 3),
     sessions as (select * from feed_sessions where station_id in (from chosen))
select 'station' as table_name, station_id, null::bigint as session_id, null::timestamp as record_time, null::date as dt
from feed_stations where station_id in (from chosen)
union all select 'weather', null, null, null, dt from feed_weather
union all select 'session', station_id, session_id, null, null from sessions
union all select 'snapshot', station_id, null, record_time, null from feed_snapshots where station_id in (from chosen)
union all select 'bms', null, session_id, record_time, null from feed_bms
where session_id in (select session_id from sessions)
