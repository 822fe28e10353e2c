-- One request per page offset of every usable search.
SELECT search_id, search_key, CAST(o AS INTEGER) AS start_index,
       CAST(least(page_size, total_requested - o) AS INTEGER) AS max_results
FROM (SELECT search_id, keyword AS search_key, page_size, total_requested,
             unnest(range(0, total_requested, page_size)) AS o
      FROM search_log
      WHERE regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
        AND total_requested > 0 AND page_size > 0)
