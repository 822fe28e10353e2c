-- Share of each top-three author list in their total, half to even to one decimal.
WITH t AS (
  SELECT min(book_authors) AS book_authors, count(*) AS book_count FROM catalog_books
  GROUP BY lower(strip_accents(book_authors))
  HAVING lower(strip_accents(min(book_authors))) <> 'na'
  ORDER BY book_count DESC, book_authors ASC LIMIT 3)
SELECT book_authors, book_count,
       round_even(100.0 * book_count / sum(book_count) OVER (), 1) AS share FROM t
