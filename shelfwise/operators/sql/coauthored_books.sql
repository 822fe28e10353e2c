-- Books with more than three entries on the author list.
SELECT book_id, book_title AS BOOKS, book_authors AS AUTHORS, CAST(len(authors) AS INTEGER) AS AUTHOR_COUNT
FROM catalog_books WHERE authors IS NOT NULL AND len(authors) > 3
