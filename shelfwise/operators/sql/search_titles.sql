-- Titles containing 'ren', ignoring case and accents.
SELECT book_title AS BOOKS FROM catalog_books
WHERE contains(lower(strip_accents(book_title)), 'ren')
