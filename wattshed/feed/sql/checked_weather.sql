select * replace ((isodow(dt) - 1)::int as weekday), quality_flags in ([], ['weekday']) as accepted
from (
    select *, list_filter([
        case when dt is null or weekday is null or holiday is null or sky_condition is null
                  or (isfinite(temp_high) and isfinite(temp_low) and isfinite(precipitation)) is not true
                      then 'required' end,
        case when count(*) over (partition by dt) > 1 then 'duplicate' end,
        case when holiday not in (0, 1) or sky_condition < 0 or sky_condition > 4
                  or (isfinite(temp_high) and isfinite(temp_low) and temp_high < temp_low)
                  or (isfinite(precipitation) and precipitation < 0) then 'weather_domain' end,
        case when weekday != isodow(dt) - 1 then 'weekday' end
    ], lambda flag: flag is not null) as quality_flags
    from feed_weather
)
