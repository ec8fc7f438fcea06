-- uses: accepted_snapshots
with days as (
    select station_id, record_time::date as dt, device_count, count(*)::int as samples,
           sum(in_use) / (device_count * count(*)) as utilization, sum(fault) / (device_count * count(*)) as fault_rate,
           avg(queue_count) as avg_queue, max(fault) as max_fault, max(queue_count) as max_queue,
           case when max(fault) > 0 then first(record_time order by fault desc, record_time) end as max_fault_time,
           case when max(queue_count) > 0 then first(record_time order by queue_count desc, record_time) end
               as max_queue_time,
           arg_max(in_use, record_time) as last_in_use, arg_max(idle, record_time) as last_idle,
           arg_max(fault, record_time) as last_fault
    from accepted_snapshots
    group by station_id, dt, device_count
), scored as (
    select * exclude (device_count),
           greatest(0, least(100, round_even(round(100 - 200 * fault_rate - 30 * max_fault / device_count
               - least(2.5 * avg_queue, 15)
                                                   - 50 * greatest(0, utilization - 0.85), 6), 0)))::int as health,
           case when max_fault > 0 then 'fault' when utilization >= 0.7 or max_queue > 0 then 'busy'
               else 'normal' end as load_level
    from days
)
select *, row_number() over (partition by dt order by health desc, utilization desc, station_id) as rank_no from scored
