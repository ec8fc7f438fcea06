select clean_name, min(station_id) as station_id, first(longitude order by station_id) as longitude,
       first(latitude order by station_id) as latitude, list_sort(list(station_id))[2:] as dropped_ids
from (select *, regexp_replace(split_part(station_name, '(', 1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    as clean_name from app_stations)
where clean_name != '' and longitude is not null and latitude is not null
group by clean_name
