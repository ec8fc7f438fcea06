select distinct station_id, pile_id, charge_start_time, charge_end_time, total_elec_kwh, total_fee from public_orders
