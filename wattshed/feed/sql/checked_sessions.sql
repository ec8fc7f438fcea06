-- uses: typed_sessions, accepted_stations
select *, not list_has_any(quality_flags,
           ['required', 'duplicate', 'foreign_key', 'session_domain', 'dimension_mismatch']) as accepted,
       case when accepted then date_diff('second', created, ended) end as duration_seconds,
       kwh_total::double * 3600 / duration_seconds as average_power_kw,
       case when accepted then (isodow(created) - 1)::int end as weekday
from (
    select s.*, list_filter([
        case when list_count([session_id, user_id, s.station_id, start_hour, end_hour, manager_vehicle, s.facility_type,
                              mon, tues, wed, thurs, fri, sat, sun]) < 14
                  or list_count([kwh_total, charging_fees, charge_time_hrs]) < 3 or created is null or ended is null
                  or coalesce(trim(weekday_text, ' '), '') = '' or coalesce(trim(platform, ' '), '') = ''
                  or coalesce(trim(s.district, ' '), '') = '' then 'required' end,
        case when count(*) over (partition by session_id) > 1 then 'duplicate' end,
        case when st.station_id is null or not exists (select 1 from feed_weather where dt = created::date)
            then 'foreign_key' end,
        case when ended <= created or kwh_total < 0 or charging_fees < 0 or charge_time_hrs <= 0
            then 'session_domain' end,
        case when s.facility_type != st.facility_type or s.district != st.district then 'dimension_mismatch' end,
        case when abs(date_diff('second', created, ended) - charge_time_hrs::decimal(30, 6) * 3600) > 72
            then 'duration' end,
        case when list_bool_or(list_transform([mon, tues, wed, thurs, fri, sat, sun],
                                              lambda mark, day: mark != (isodow(created) = day)::int))
                                                  then 'weekday_onehot' end,
        case when created::date != ended::date then 'cross_midnight' end
    ], lambda flag: flag is not null) as quality_flags
    from typed_sessions s
    left join accepted_stations st on s.station_id = st.station_id
)
