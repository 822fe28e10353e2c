-- Searches whose distinct words contain, or are contained in, those of the user's search before.
WITH s AS (SELECT query_id, user_id, submitted_at, list_sort(list_distinct(list_filter(
             regexp_split_to_array(lower(keyword), '[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: w <> ''))) AS words
           FROM user_searches WHERE user_id IS NOT NULL),
p AS (SELECT *, lag(words) OVER w AS before, lag(query_id) OVER w AS previous_query_id
      FROM s WHERE len(words) > 0 WINDOW w AS (PARTITION BY user_id ORDER BY submitted_at, query_id))
SELECT query_id, user_id, previous_query_id,
       CASE WHEN len(words) > len(before) THEN 'narrowed' ELSE 'widened' END AS change,
       CASE WHEN len(words) > len(before) THEN list_filter(words, lambda w: NOT list_contains(before, w))
            ELSE list_filter(before, lambda w: NOT list_contains(words, w)) END AS words
FROM p WHERE (len(words) > len(before) AND list_has_all(words, before)) OR (len(words) < len(before) AND list_has_all(before, words))
