-- uses: checked_rows, missing_feed_cells
with rules as (
    select table_name, unnest(['required', 'duplicate'] || own) as rule_id
    from (values ('station', ['station_domain']),
                 ('weather', ['weather_domain', 'weekday']),
                 ('session', ['foreign_key', 'session_domain', 'dimension_mismatch', 'duration', 'weekday_onehot',
                     'cross_midnight']),
                 ('snapshot', ['foreign_key', 'snapshot_domain', 'capacity_conflict', 'zero_cumulative']),
                 ('bms', ['foreign_key', 'bms_range', 'soc_decrease', 'negative_current'])) tables(table_name, own)
), calendar as (
    select coalesce(max(dt) - min(dt) + 1, 0) as days, count(distinct dt) as known from feed_weather
), counts as (
    select table_name, rule_id, count(accepted) as total_count,
           count(*) filter (list_contains(quality_flags, rule_id)) as failed_count
    from rules left join checked_rows using (table_name)
    group by table_name, rule_id
    union all
    select 'weather', 'missing_grid', days, days - known from calendar
    union all
    select 'snapshot', 'missing_grid', days * 96 * (select count(distinct station_id) from feed_stations),
           (select coalesce(sum(missing_cells), 0)::bigint from missing_feed_cells)
    from calendar
)
select table_name, rule_id,
       case when rule_id in ('weekday', 'duration', 'weekday_onehot', 'capacity_conflict', 'soc_decrease') then 'WARN'
            when rule_id in ('cross_midnight', 'negative_current', 'zero_cumulative') then 'INFO'
                else 'ERROR' end as severity,
       case when rule_id in ('soc_decrease', 'missing_grid') then 'alert' when rule_id = 'zero_cumulative'
           then 'disable'
            when severity = 'WARN' then 'fix' when severity = 'INFO' then 'keep' else 'reject' end as action,
       total_count, failed_count, failed_count / greatest(total_count, 1) as failed_rate
from counts
