-- Leading-digit year above 2010 and at least 500 pages.
SELECT book_title AS BOOK, year AS YEAR, pageCount AS PAGES FROM catalog_books
WHERE coalesce(TRY_CAST(regexp_extract(year, '^[0-9]+') AS BIGINT), 0) > 2010 AND pageCount >= 500
