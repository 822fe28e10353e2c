-- Per UTC day: requests, HTTP errors, malformed bodies, incomplete searches by first fetch day.
WITH p AS (SELECT DISTINCT page_id, search_id, start_index, fetched_at, http_status, body FROM fetch_pages),
plan AS (SELECT search_id, CAST(o AS INTEGER) AS start_index FROM (SELECT search_id, unnest(range(0, total_requested, page_size)) AS o FROM search_log WHERE regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND total_requested > 0 AND page_size > 0)),
landed AS (SELECT DISTINCT search_id FROM p),
covered AS (SELECT DISTINCT search_id, start_index FROM p WHERE http_status = 200 AND body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
inc AS (SELECT DISTINCT pl.search_id FROM plan pl JOIN landed USING (search_id)
        LEFT JOIN covered c ON c.search_id = pl.search_id AND c.start_index = pl.start_index
        WHERE c.search_id IS NULL),
first AS (SELECT search_id, CAST(min(fetched_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM p GROUP BY search_id),
inc_day AS (SELECT day, count(*) AS n FROM first WHERE search_id IN (SELECT search_id FROM inc) GROUP BY day)
SELECT d.day, d.requests, d.http_errors, d.malformed, coalesce(i.n, 0) AS incomplete_searches
FROM (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
             count(*) FILTER (WHERE http_status <> 200) AS http_errors,
             count(*) FILTER (WHERE http_status = 200 AND NOT (http_status = 200 AND body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false))) AS malformed
      FROM p GROUP BY 1) d LEFT JOIN inc_day i USING (day)
