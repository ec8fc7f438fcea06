-- uses: checked_snapshots
select station_id, record_time, in_use, idle_raw, fault_raw, idle, fault, telemetry_kwh, quality_flags, accepted
from checked_snapshots
