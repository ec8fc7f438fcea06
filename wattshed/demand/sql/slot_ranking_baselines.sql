-- uses: split_sessions, slot_ranks
select split, model, count(*) as n, avg((r = 1)::int) as hit_rate_1, avg((r <= 3)::int) as hit_rate_3,
       avg(1 / r) as mrr,
       avg(if(r <= 3, 1 / log2(r + 1), 0)) as ndcg_3
from split_sessions join slot_ranks using (user_id, slot)
where split != 'train'
group by split, model
