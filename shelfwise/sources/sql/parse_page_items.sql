-- Items of usable pages with their 0-based position.
WITH p AS (SELECT DISTINCT page_id, search_id, start_index, body FROM fetch_pages WHERE http_status = 200 AND body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
i AS (SELECT page_id, search_id, start_index, json_extract(body, '$.items') AS items FROM p)
SELECT page_id, search_id, start_index, CAST(pos AS INTEGER) AS item_pos,
       json_extract_string(items, '$[' || pos || '].id') AS id,
       json_extract_string(items, '$[' || pos || '].volumeInfo.title') AS title
FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(items), 0) AS BIGINT))) AS pos FROM i
      WHERE items IS NOT NULL AND json_type(items) = 'ARRAY')
