-- uses: accepted_stations
with flagged as (
    select s.* exclude (idle, fault), idle as idle_raw, fault as fault_raw, device_count, list_filter([
        case when list_count([s.station_id, in_use, idle, fault, queue_count]) < 5 or record_time is null
                  or (isfinite(charging_power_kw) and isfinite(cum_kwh_day)) is not true then 'required' end,
        case when count(*) over (partition by s.station_id, record_time) > 1 then 'duplicate' end,
        case when st.station_id is null then 'foreign_key' end,
        case when in_use < 0 or idle < 0 or fault < 0 or queue_count < 0
            or (isfinite(charging_power_kw) and charging_power_kw < 0)
                  or in_use > device_count or epoch_us(record_time) % 900000000 != 0 then 'snapshot_domain' end,
        case when in_use::bigint + idle + fault != device_count then 'capacity_conflict' end,
        case when cum_kwh_day = 0 then 'zero_cumulative' end
    ], lambda flag: flag is not null) as quality_flags
    from feed_snapshots s
    left join accepted_stations st on s.station_id = st.station_id
)
select *, not list_has_any(quality_flags, ['required', 'duplicate', 'foreign_key', 'snapshot_domain']) as accepted,
       case when accepted then least(fault_raw, device_count - in_use) end as fault,
       case when accepted then device_count - in_use - fault end as idle,
       case when accepted then charging_power_kw / 4 end as telemetry_kwh
from flagged
