-- uses: accepted_sessions
with readings as (
    select session_id, record_time, soc as soc_as_read,
           case when isfinite(columns(* exclude (session_id, record_time)))
               then columns(* exclude (session_id, record_time)) end
    from feed_bms
), moments as (
    select session_id, record_time, lag(max(soc)) over (partition by session_id order by record_time) as previous_soc
    from readings
    where session_id is not null and record_time is not null
    group by session_id, record_time
), flagged as (
    select r.*, list_filter([
        case when r.session_id is null or r.record_time is null
                  or list_count([soc, pack_voltage_v, charge_current_a, max_cell_voltage_v, min_cell_voltage_v,
                      max_temperature_c,
                                 min_temperature_c, available_energy_kw, available_capacity_ah]) < 9
                                     then 'required' end,
        case when count(*) over (partition by r.session_id, r.record_time) > 1 then 'duplicate' end,
        case when s.session_id is null then 'foreign_key' end,
        case when soc < 0 or soc > 100 or max_cell_voltage_v < min_cell_voltage_v
            or max_temperature_c < min_temperature_c
                  or r.record_time < created or r.record_time > ended then 'bms_range' end,
        case when soc < previous_soc then 'soc_decrease' end,
        case when charge_current_a < 0 then 'negative_current' end
    ], lambda flag: flag is not null) as flags
    from readings r
    left join accepted_sessions s on r.session_id = s.session_id
    left join moments m on r.session_id = m.session_id and r.record_time = m.record_time
)
select session_id, record_time, soc_as_read as soc,
       case when accepted then abs(charge_current_a) end as charge_current_abs_a,
       case when accepted then available_energy_kw end as available_energy_kwh, flags as quality_flags, accepted
from (select *, not list_has_any(flags, ['required', 'duplicate', 'foreign_key', 'bms_range']) as accepted from flagged)
