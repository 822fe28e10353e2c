-- Named publisher groups with more than ten titled books.
SELECT min(publisher) AS PUBLISHER, count(book_title) AS NUMBER_OF_BOOKS FROM catalog_books
GROUP BY lower(strip_accents(publisher))
HAVING lower(strip_accents(min(publisher))) <> 'na' AND count(book_title) > 10
