-- Distinct landed pages that are HTTP errors or not one valid JSON object.
SELECT page_id, search_id, start_index, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'malformed' END AS reason
FROM (SELECT DISTINCT page_id, search_id, start_index, http_status, body FROM fetch_pages)
WHERE NOT (http_status = 200 AND body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false))
