-- uses: accepted_sessions
select user_id, session_id, created, (weekday * 24 + hour(created))::int as slot, kwh_total::double as kwh,
       case row_number() over (partition by user_id order by created desc, session_id desc)
            when 1 then 'test' when 2 then 'validation' else 'train' end as split
from accepted_sessions
