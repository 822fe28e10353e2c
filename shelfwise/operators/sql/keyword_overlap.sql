-- Shared volumes and Jaccard similarity of intersecting keyword pairs.
WITH kv AS (SELECT DISTINCT keyword, volume FROM (SELECT *, lower(regexp_replace(search_key, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS keyword, CASE WHEN regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' THEN regexp_replace(id, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS volume FROM volume_records WHERE lower(regexp_replace(search_key, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> '') WHERE volume IS NOT NULL),
n AS (SELECT keyword, count(*) AS c FROM kv GROUP BY keyword),
s AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared
      FROM kv a JOIN kv b ON a.volume = b.volume AND a.keyword < b.keyword GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared, shared / (na.c + nb.c - shared) AS jaccard
FROM s JOIN n na ON na.keyword = keyword_a JOIN n nb ON nb.keyword = keyword_b
