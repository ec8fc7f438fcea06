select station_id, rule_no::int as rule_no,
       try_cast(listed.start_time[:2] as int) * 60 + try_cast(listed.start_time[4:] as int) as since,
       try_cast(listed.end_time[:2] as int) * 60 + try_cast(listed.end_time[4:] as int) as until, listed.band,
       listed.price::decimal(18, 2) as price, coalesce(listed.service_fee, 0)::decimal(18, 2) as service_fee
from (select station_id, generate_subscripts(price_rules, 1) as rule_no, unnest(price_rules) as listed
    from app_stations)
where listed.price is not null and listed.start_time != listed.end_time
  and regexp_full_match(listed.start_time, '([01]\d|2[0-3]):[0-5]\d')
      and regexp_full_match(listed.end_time, '([01]\d|2[0-3]):[0-5]\d|24:00')
