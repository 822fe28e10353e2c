-- Per search key, the largest named publisher groups, ties kept.
WITH g AS (
  SELECT search_key, min(publisher) AS publisher, count(*) AS book_count FROM catalog_books
  GROUP BY search_key, lower(strip_accents(publisher))
  HAVING lower(strip_accents(min(publisher))) <> 'na')
SELECT search_key, publisher, book_count FROM g
WHERE book_count = (SELECT max(book_count) FROM g g2 WHERE g2.search_key = g.search_key)
