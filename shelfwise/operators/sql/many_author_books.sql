-- Books whose author string has three or more commas.
SELECT book_title AS BOOKS, book_authors AS AUTHORS FROM catalog_books
WHERE length(book_authors) - length(replace(book_authors, ',', '')) + 1 > 3
