-- Top three whole author strings, 'NA' excluded.
SELECT min(book_authors) AS book_authors, count(*) AS book_count FROM catalog_books
GROUP BY lower(strip_accents(book_authors))
HAVING lower(strip_accents(min(book_authors))) <> 'na'
ORDER BY book_count DESC, book_authors ASC LIMIT 3
