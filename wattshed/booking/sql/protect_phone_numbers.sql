select user_id, if(migrated, sha256('demo-salt' || plain), plain) as phone,
       case when not migrated then mask when length(plain) < 7 then plain
           else left(plain, 3) || '****' || right(plain, 4) end as phone_masked,
       migrated
from (select user_id, phone as plain, phone_masked as mask, not regexp_full_match(phone, '[0-9a-f]{64}') as migrated
    from app_users)
