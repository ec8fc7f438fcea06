select * exclude (kwh_total, charging_fees, charge_time_hrs, created, ended),
       try_cast(regexp_extract(trim(columns(['kwh_total', 'charging_fees', 'charge_time_hrs']), ' '),
           '^[+-]?\d+(\.\d+)?$') as decimal(18, 6)),
       try_strptime(regexp_extract(trim(columns(['created', 'ended']), ' '), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
           '%Y-%m-%d %H:%M:%S')
from feed_sessions
