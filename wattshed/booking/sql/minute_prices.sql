-- uses: usable_rules
with chosen as (
    select station_id, minute, band, price + service_fee as rule_price,
           if(since < until, minute >= since and minute < until, minute >= since or minute < until) as covers
    from (select station_id, unnest(range(1440)) as minute from (select distinct station_id from app_orders))
    left join usable_rules using (station_id)
    qualify row_number() over (partition by station_id, minute order by covers desc, since, rule_no) = 1
)
select station_id, minute, (case when rule_price > 0 then rule_price when price > 0 then price else 1 end)::decimal(18,
           2) as unit_price,
       case when rule_price > 0 then if(covers, 'rule', 'first_rule') when price > 0 then 'station'
           else 'default' end as price_source,
       case when rule_price > 0 then band end as band
from chosen left join app_stations using (station_id)
