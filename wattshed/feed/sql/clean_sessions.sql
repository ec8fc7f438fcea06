-- uses: checked_sessions
select session_id, user_id, station_id, created, ended, kwh_total, charging_fees, quality_flags, accepted,
       duration_seconds, average_power_kw, weekday
from checked_sessions
