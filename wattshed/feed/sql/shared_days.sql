-- uses: accepted_sessions, accepted_snapshots
select created::date as dt from accepted_sessions intersect select record_time::date from accepted_snapshots
