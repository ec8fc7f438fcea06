-- uses: load_feature_table
with hours as (
    select station_id, event_hour, split, device_count, load_kwh / device_count as value,
           row_number() over (partition by station_id order by event_hour) - 1 as earlier_rows
    from load_feature_table
), usual as (
    select own.station_id, own.event_hour, avg(earlier.value) as usual
    from (select *, unnest(generate_series(1, 8)) as weeks from hours) own
    join hours earlier on earlier.station_id = own.station_id and earlier.event_hour = own.event_hour
        - to_hours(168 * weeks)
    group by all
), windows as (
    select *, list(value) over behind as history, list(value) over ahead as actual, list(usual) over ahead as expected,
           last(split) over ahead as last_split
    from hours left join usual using (station_id, event_hour)
    window behind as (partition by station_id order by event_hour range between interval 168 hour preceding
        and interval 1 hour preceding),
           ahead as (partition by station_id order by event_hour range between current row
               and interval 23 hour following)
)
select station_id, event_hour, split, device_count, history,
       [actual[1], list_sum(actual[:6]), list_sum(actual)] as targets,
       [expected[1], list_sum(expected[:6]), list_sum(expected)] as baselines
from windows
where len(history) = 168 and len(actual) = 24 and split = last_split and split != 'demo'
    and (split != 'train' or earlier_rows % 6 = 0)
