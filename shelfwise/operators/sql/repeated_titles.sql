-- Title, authors and year stored more than twice (ignoring case and accents).
SELECT min(book_title) AS BOOKS, min(book_authors) AS AUTHORS, min(year) AS YEAR FROM catalog_books
WHERE lower(strip_accents(book_authors)) <> 'na' AND lower(strip_accents(year)) <> 'na'
GROUP BY lower(strip_accents(book_title)), lower(strip_accents(book_authors)), lower(strip_accents(year))
HAVING count(*) > 2
