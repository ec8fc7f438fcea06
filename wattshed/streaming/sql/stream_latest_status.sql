-- uses: checked_snapshots
select station_id, record_time, device_count, in_use,
       device_count - in_use - least(fault_raw, device_count - in_use) as idle,
       least(fault_raw, device_count - in_use) as fault, queue_count, charging_power_kw
from checked_snapshots
where not list_has_any(quality_flags, ['required', 'foreign_key', 'snapshot_domain'])
qualify row_number() over (partition by station_id
                           order by record_time desc, in_use desc, fault_raw desc, queue_count desc,
                           charging_power_kw desc) = 1
