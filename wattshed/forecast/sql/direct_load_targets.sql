-- uses: load_feature_table
select origin.station_id, origin.event_hour, horizon, max(later.event_hour) as target_end,
       sum(later.load_kwh) as target_kwh,
       sum(later.baseline_8week) as baseline_kwh, sum(later.load_kwh) / origin.device_count as label_per_device,
       if(origin.split != 'demo' and arg_max(later.split, later.event_hour) = origin.split, origin.split, 'excluded')
           as split
from (select *, unnest(range(horizon)) as ahead
    from (select *, unnest([1, 6, 24]) as horizon from load_feature_table)) origin
join load_feature_table later on later.station_id = origin.station_id and later.event_hour = origin.event_hour
    + to_hours(ahead)
group by origin.station_id, origin.event_hour, horizon, origin.device_count, origin.split
having count(*) = horizon
