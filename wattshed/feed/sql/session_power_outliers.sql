-- uses: accepted_sessions
with quartiles as (
    select station_id, powers[ceil(0.25 * len(powers))::bigint] as q1, powers[ceil(0.75 * len(powers))::bigint] as q3
    from (select station_id, list_sort(list(average_power_kw)) as powers from accepted_sessions group by station_id)
)
select session_id, station_id, average_power_kw, q1, q3, q3 + 1.5 * (q3 - q1) as limit_kw
from accepted_sessions join quartiles using (station_id)
where average_power_kw - limit_kw > 1e-9
