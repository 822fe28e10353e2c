-- Books sharing author string and year with another book.
WITH k AS (
  SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(book_authors)), lower(strip_accents(year))) AS n
  FROM catalog_books
  WHERE lower(strip_accents(book_authors)) <> 'na' AND lower(strip_accents(year)) <> 'na')
SELECT book_id, book_title AS BOOKS, book_authors AS AUTHORS, year AS YEAR FROM k WHERE n > 1
