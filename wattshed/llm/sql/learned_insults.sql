with drawn as (
    select doc_id, bool_and(toxic <> 0) as toxic from labels where doc_id is not null and toxic is not null
    group by doc_id order by md5(doc_id::varchar) limit 10000),
examples as (
    select coalesce(text, '') as body, bool_and(toxic) as toxic from documents join drawn using (doc_id) group by body),
uses as (
    select md5(body) as example, toxic, unnest(list_distinct(regexp_extract_all(lower(body), '[\p{L}\p{M}]+'))) as term
    from examples),
counted as (
    select term, count(*) filter (toxic) as in_toxic, count(*) filter (not toxic) + 1 as in_harmless
    from uses group by term),
named as (
    select term from uses join counted using (term)
    where toxic and in_toxic >= 4 * in_harmless and 100 * in_harmless <= (select count(*) from examples where not toxic)
    qualify row_number() over (partition by example order by in_toxic / in_harmless desc, term) <= 3)
select term from named group by term order by count(*) desc, term limit 2000
