-- uses: rule_counts
with dimensions as (
    select group_name, unnest(rules) as rule_id
    from (values ('completeness', ['required', 'missing_grid']),
                 ('uniqueness', ['duplicate']),
                 ('validity', ['station_domain', 'weather_domain', 'session_domain', 'snapshot_domain', 'bms_range']),
                 ('consistency', ['foreign_key', 'dimension_mismatch', 'duration', 'weekday', 'weekday_onehot',
                     'capacity_conflict']),
                 ('timeliness', ['missing_grid', 'soc_decrease'])) listed(group_name, rules)
)
select kind, group_name, count(*) as rules, sum(failed_count)::bigint as rule_hits, max(failed_rate) as worst_rate,
       100 - 100 * max(failed_rate) as score
from (
    select 'table' as kind, table_name || '/' || severity as group_name, failed_count, failed_rate from rule_counts
    union all
    select 'dimension', group_name, failed_count, failed_rate from rule_counts join dimensions using (rule_id)
)
group by kind, group_name
