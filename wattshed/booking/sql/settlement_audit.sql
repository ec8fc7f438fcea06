-- uses: piles
select order_id, user_id, amount, expected_amount, findings
from (
    select *, case when price_snapshot > 0 then round(energy::decimal(24, 3) * price_snapshot, 2)::decimal(22, 2) end
           as expected_amount,
           list_filter([
               case when abs(amount - expected_amount) > 0.02 then 'amount_mismatch' end,
               case when refund_amount > amount + 0.01 then 'excess_refund' end,
               case when target_value > 0 and ((target_type = 1 and energy > target_value)
                   or (target_type = 2 and amount > target_value)
                                               or (target_type = 3 and sim_minutes > target_value))
                                                   then 'over_target' end,
               case when status = 0 and count(*) over (partition by user_id, status) > 1 then 'several_active' end,
               case when not known_user then 'unknown_user' end,
               case when not known_pile then 'unknown_pile' end
           ], lambda finding: finding is not null) as findings
    from (select *, user_id in (select user_id from app_users) as known_user,
                 exists (select 1 from piles p where p.station_id = o.station_id and p.pile_no = o.pile_no)
                     as known_pile
          from app_orders o)
)
where len(findings) > 0
