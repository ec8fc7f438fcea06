select coalesce(map([0, 1, 2, 3, 4], ['charging', 'finished', 'waiting', 'cancelled', 'abnormal'])[status], 'unknown')
       as status_label,
       coalesce(map([0, 1, 2, 3, 4, 5], ['user', 'target', 'balance', 'timeout', 'admin', 'fault'])[finish_type],
           'unknown') as finish_label,
       coalesce(map([0, 1, 2, 3], ['none', 'energy', 'amount', 'minutes'])[target_type], 'unknown') as target_label,
       count(*) as orders, sum(coalesce(energy, 0))::decimal(18, 3) as energy_kwh,
       sum(coalesce(amount, 0))::decimal(18, 2) as amount,
       sum(coalesce(refund_amount, 0))::decimal(18, 2) as refunds
from app_orders
group by 1, 2, 3
