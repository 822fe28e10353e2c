-- Per landed search: planned pages, responses by outcome, retried offsets, coverage, time range.
WITH p AS (SELECT DISTINCT page_id, search_id, search_key, start_index, fetched_at, http_status, body FROM fetch_pages),
c AS (SELECT *, http_status = 200 AND body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM p),
plan AS (SELECT search_id, CAST(o AS INTEGER) AS start_index FROM (
           SELECT search_id, unnest(range(0, total_requested, page_size)) AS o FROM search_log
           WHERE regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND total_requested > 0 AND page_size > 0)),
per_offset AS (SELECT search_id, start_index, count(*) AS n, bool_or(ok) AS ok FROM c GROUP BY 1, 2),
o AS (SELECT po.search_id,
             count(*) FILTER (WHERE n > 1) AS retried_offsets,
             count(*) FILTER (WHERE ok AND pl.search_id IS NOT NULL) AS covered_pages
      FROM per_offset po LEFT JOIN plan pl USING (search_id, start_index) GROUP BY 1),
planned AS (SELECT search_id, count(*) AS planned_pages FROM plan GROUP BY 1),
g AS (SELECT search_id, min(search_key) AS search_key, count(*) AS responses,
             count(*) FILTER (WHERE http_status <> 200) AS http_errors,
             count(*) FILTER (WHERE http_status = 200 AND NOT ok) AS malformed,
             min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
      FROM c GROUP BY 1)
SELECT g.search_id, search_key, coalesce(planned_pages, 0) AS planned_pages, responses, http_errors, malformed,
       retried_offsets, covered_pages, covered_pages = coalesce(planned_pages, 0) AS complete,
       first_fetched AT TIME ZONE 'UTC' AS first_fetched, last_fetched AT TIME ZONE 'UTC' AS last_fetched
FROM g JOIN o USING (search_id) LEFT JOIN planned USING (search_id)
