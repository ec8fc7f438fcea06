with calendar as (
    select unnest(generate_series(min(dt), max(dt), interval 1 day))::date as dt from feed_weather
), cells as (
    select station_id, dt, dt + to_minutes(15 * quarter) as record_time
    from (select distinct station_id from feed_stations where station_id is not null), calendar,
        range(96) quarters(quarter)
), marked as (
    select cells.*, sent.station_id is null as missing
    from cells
    left join (select distinct station_id, record_time from feed_snapshots) sent
        on cells.station_id = sent.station_id and cells.record_time = sent.record_time
)
select station_id, dt, count_if(missing)::int as missing_cells, min(record_time) filter (missing) as first_missing,
       max(record_time) filter (missing) as last_missing,
       dt not in (select dt from feed_weather where dt is not null) as weather_missing
from marked
group by station_id, dt
having count_if(missing) > 0 or dt not in (select dt from feed_weather where dt is not null)
