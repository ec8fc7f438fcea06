-- uses: learned_insults
with split as (
    select doc_id, coalesce(text, '') as body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split),
phrases as (
    select doc_id, place, word || ' ' || lead(word) over onward || ' ' || lead(word, 2) over onward as phrase
    from placed window onward as (partition by doc_id order by place)),
repeated as (
    select doc_id, place from phrases where phrase is not null qualify count(*) over (partition by doc_id, phrase) > 1),
covered as (
    select doc_id, count(distinct place) as n
    from (select doc_id, unnest([place, place + 1, place + 2]) as place from repeated) group by doc_id),
english as (
    select unnest(string_split('asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron '
                               || 'pathetic scum scumbag stupid trash worthless', ' ')) as term),
listed as (select term from english union select term || 's' from english union select term from learned_insults),
abusive as (
    select doc_id, count(*) as n_insults
    from (select doc_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{M}]+')) as term from split) as used
    join listed using (term) group by doc_id),
measured as (
    select doc_id, body, len(words) as n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols, len(lines) as n_lines,
           len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(n, 0) as n_repeat_words
    from split left join covered using (doc_id))
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed,
       not (base_failed
            or 100 * n_symbols > 3 * length(body)
            or (n_dup_lines >= 3 and 100 * n_dup_lines > 40 * n_lines)
            or 100 * len(regexp_extract_all(body, '\p{Lu}')) > 30 * length(body)
            or 2 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > length(body)
            or coalesce(n_insults, 0) >= greatest(2, length(body) / 1000)) as kept
from measured left join abusive using (doc_id)
