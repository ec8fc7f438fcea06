-- uses: split_sessions, user_slot_profile
with scores as (
    select user_id, slot, unnest(['global_popular', 'user_history']) as model, unnest([all_visits, visits]) as score
    from (select user_id, unnest(range(168))::int as slot from (select distinct user_id from split_sessions))
    left join (select slot, sum(visits) as all_visits from user_slot_profile group by slot) using (slot)
    left join user_slot_profile using (user_id, slot)
)
select user_id, slot, model, row_number() over (partition by user_id, model order by coalesce(score, 0) desc, slot) as r
from scores
