select station_id, station_name, pile_no::int as pile_no, pile.code, pile.power_kw, pile.status, pile.total_count,
       pile.total_duration
from (select station_id, station_name, generate_subscripts(piles, 1) as pile_no, unnest(piles) as pile
    from app_stations)
