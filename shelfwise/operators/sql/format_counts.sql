-- Books per isEbook value.
SELECT count(*) AS book_count, isEbook FROM catalog_books GROUP BY isEbook
