-- Prolific publishers numbered by size, then name.
WITH p AS (
  SELECT min(publisher) AS PUBLISHER, count(book_title) AS NUMBER_OF_BOOKS FROM catalog_books
  GROUP BY lower(strip_accents(publisher))
  HAVING lower(strip_accents(min(publisher))) <> 'na' AND count(book_title) > 10)
SELECT CAST(row_number() OVER (ORDER BY NUMBER_OF_BOOKS DESC, PUBLISHER ASC) AS INTEGER) AS RANK,
       PUBLISHER, NUMBER_OF_BOOKS FROM p
