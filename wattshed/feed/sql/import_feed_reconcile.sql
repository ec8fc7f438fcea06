-- uses: typed_sessions
with loaded as (
    select 'station' as table_name, station_id as id, null::timestamp as moment, update_time as dt, false as orphan
    from feed_stations
    union all select 'weather', null, dt, dt, false from feed_weather
    union all select 'session', session_id, null, created::date,
           (station_id in (select station_id from feed_stations)) is not true
              from typed_sessions
    union all select 'snapshot', station_id, record_time, record_time::date,
                     (station_id in (select station_id from feed_stations)) is not true from feed_snapshots
    union all select 'bms', session_id, record_time, record_time::date,
                     (session_id in (select session_id from feed_sessions)) is not true from feed_bms
), numbered as (
    select *, row_number() over (partition by table_name, id, moment) as copy_no from loaded
)
select table_name, count(orphan) as source_rows, count(orphan) as loaded_rows,
       count(*) filter (copy_no = 2) as repeated_keys,
       count(*) filter (orphan) as orphan_rows, min(dt) as first_date, max(dt) as last_date,
       repeated_keys + orphan_rows = 0 as passed
from (select unnest(['station', 'weather', 'session', 'snapshot', 'bms']) as table_name)
left join numbered using (table_name)
group by table_name
