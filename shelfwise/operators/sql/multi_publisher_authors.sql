-- Author strings and years with more than one publisher.
SELECT min(book_authors) AS AUTHORS, min(year) AS YEAR,
       count(DISTINCT lower(strip_accents(publisher))) AS PUBLISHER_COUNT, count(*) AS BOOK_COUNT
FROM catalog_books
WHERE lower(strip_accents(book_authors)) <> 'na' AND lower(strip_accents(year)) <> 'na'
GROUP BY lower(strip_accents(book_authors)), lower(strip_accents(year))
HAVING count(DISTINCT lower(strip_accents(publisher))) > 1
