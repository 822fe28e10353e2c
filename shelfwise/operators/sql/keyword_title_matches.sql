-- Per normalised keyword: searches and catalogue titles containing it, ignoring case and accents.
WITH k AS (SELECT lower(regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS keyword, count(*) AS searches FROM search_log WHERE lower(regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> '' GROUP BY 1)
SELECT keyword, searches,
       (SELECT count(*) FROM catalog_books
        WHERE contains(lower(strip_accents(book_title)), lower(strip_accents(keyword)))) AS matching_titles
FROM k
