select *, len(quality_flags) = 0 as accepted
from (
    select *, list_filter([
        case when station_id is null or facility_type is null or device_count is null or update_time is null
                  or coalesce(trim(district, ' '), '') = '' or coalesce(trim(station_name, ' '), '') = ''
                  or coalesce(trim(address, ' '), '') = '' or coalesce(trim(open_time, ' '), '') = ''
                      then 'required' end,
        case when count(*) over (partition by station_id) > 1 then 'duplicate' end,
        case when facility_type < 1 or facility_type > 4 or device_count <= 0 then 'station_domain' end
    ], lambda flag: flag is not null) as quality_flags
    from feed_stations
)
