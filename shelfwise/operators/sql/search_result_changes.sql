-- Latest against previous search of every keyword searched twice or more.
WITH r AS (SELECT *, lower(regexp_replace(search_key, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS keyword, CASE WHEN regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS volume FROM volume_records WHERE lower(regexp_replace(search_key, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> ''),
s AS (SELECT keyword, search_id, row_number() OVER (PARTITION BY keyword ORDER BY min(fetched_at) DESC, search_id DESC) AS rk
      FROM r GROUP BY keyword, search_id),
p AS (SELECT keyword, max(search_id) FILTER (WHERE rk = 1) AS latest_search_id,
             max(search_id) FILTER (WHERE rk = 2) AS previous_search_id
      FROM s WHERE rk <= 2 GROUP BY keyword HAVING count(*) = 2),
lv AS (SELECT DISTINCT p.keyword, volume FROM r JOIN p ON r.search_id = p.latest_search_id WHERE volume IS NOT NULL),
pv AS (SELECT DISTINCT p.keyword, volume FROM r JOIN p ON r.search_id = p.previous_search_id WHERE volume IS NOT NULL)
SELECT p.keyword, latest_search_id, previous_search_id,
       (SELECT count(*) FROM lv WHERE lv.keyword = p.keyword AND (lv.keyword, lv.volume) NOT IN (SELECT keyword, volume FROM pv)) AS added,
       (SELECT count(*) FROM pv WHERE pv.keyword = p.keyword AND (pv.keyword, pv.volume) NOT IN (SELECT keyword, volume FROM lv)) AS removed,
       (SELECT count(*) FROM lv WHERE lv.keyword = p.keyword AND (lv.keyword, lv.volume) IN (SELECT keyword, volume FROM pv)) AS kept
FROM p
