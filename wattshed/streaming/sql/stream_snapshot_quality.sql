-- uses: clean_snapshots
select station_id, record_time, if(accepted, 'clean', 'quarantine') as destination, quality_flags, in_use, idle, fault
from clean_snapshots
