with lines as (
    select line_id, case when json_valid(json_text) then if(json_type(json_text) = 'OBJECT', json_text, null) end
           as line from portal_lines
), texts as (
    select *, regexp_extract(line ->> 'Start_Date___Time', '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') as start_text,
           regexp_extract(line ->> 'End_Date___Time', '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$') as end_text,
           try_cast(string_split(regexp_extract(line ->> 'Charging_Time__hh_mm_ss_', '^\d+:\d+:\d+$'), ':')
               as hugeint[]) as parts,
           try_cast(regexp_extract(trim(line ->> 'Energy__kWh_', ' '), '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') as double)
               as energy
    from lines
)
select line_id, line is not null as readable,
       try_cast(regexp_extract(line ->> 'ObjectId2', '^[+-]?\d+$') as bigint) as object_id,
       trim(line ->> 'Station_Name', ' ') as station_name, line ->> 'Address' as address,
       try_strptime(start_text, '%m/%d/%Y %H:%M') as start_ts, try_strptime(end_text, '%m/%d/%Y %H:%M') as end_ts,
       case when isfinite(energy) then energy end as energy_kwh,
       try_cast(3600 * parts[1] + 60 * parts[2] + parts[3] as bigint) as charging_seconds
from texts
