-- uses: usable_rules
select station_id, rule_no, since as start_minute, if(until < since, 1440, until) as end_minute, band, price,
       service_fee, false as inserted
from usable_rules
union all
select station_id, rule_no, 0, until, band, price, service_fee, false from usable_rules
where until < since and until > 0
union all
select station_id, rule_no, since, until, band, round(price * [0.8, 1.0, 1.3][band + 1], 2), 0.10, true
from app_stations,
     (values (1, 0, 420, 0), (2, 420, 600, 1), (3, 600, 720, 2), (4, 720, 1020, 1), (5, 1020, 1260, 2),
         (6, 1260, 1380, 1),
             (7, 1380, 1440, 0)) defaults(rule_no, since, until, band)
where coalesce(len(price_rules), 0) = 0 and price is not null
