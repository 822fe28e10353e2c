-- Landed searches with a planned offset lacking a usable response.
WITH plan AS (SELECT search_id, CAST(o AS INTEGER) AS start_index FROM (SELECT search_id, unnest(range(0, total_requested, page_size)) AS o FROM search_log WHERE regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND total_requested > 0 AND page_size > 0)),
landed AS (SELECT DISTINCT search_id FROM fetch_pages),
covered AS (SELECT DISTINCT search_id, start_index FROM fetch_pages WHERE http_status = 200 AND body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
x AS (SELECT p.search_id, p.start_index, c.search_id IS NOT NULL AS ok
      FROM plan p JOIN landed USING (search_id)
      LEFT JOIN covered c ON c.search_id = p.search_id AND c.start_index = p.start_index)
SELECT search_id, CAST(count(*) AS INTEGER) AS planned_pages,
       CAST(count(*) FILTER (WHERE ok) AS INTEGER) AS covered_pages,
       list_sort(list(start_index) FILTER (WHERE NOT ok)) AS missing_offsets
FROM x GROUP BY search_id HAVING count(*) FILTER (WHERE NOT ok) > 0
