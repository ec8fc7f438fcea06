-- uses: shared_days, station_day_status, accepted_stations, accepted_sessions, weekday_profile_forecast
with today as (
    select * from station_day_status join accepted_stations using (station_id)
    where dt = (select max(dt) from shared_days)
), events as (
    select row_number() over (order by max_fault desc, health, station_id) as place, 'urgent' as urgency, station_id,
           station_name,
           max_fault_time as event_time, max_fault::bigint as amount
    from today where max_fault > 0 qualify place <= 3
    union all
    select 10 + row_number() over (order by max_queue desc, utilization desc, station_id) as place, 'warning',
           station_id, station_name,
           max_queue_time, max_queue
    from today where max_queue > 0 qualify place <= 14
    union all
    select 20, 'info', null, null, null, count(*) from accepted_sessions
    where created::date = (select max(dt) from shared_days) having count(*) > 0
    union all
    select 21, 'info', null, null, null, hour_of_day from weekday_profile_forecast where is_peak
)
select row_number() over (order by place)::int as event_no, * exclude (place) from events qualify event_no <= 8
