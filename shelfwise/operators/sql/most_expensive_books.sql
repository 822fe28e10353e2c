-- Five highest retail prices, unpriced last, ties by book_id.
SELECT book_title AS BOOK, amount_retailPrice AS RETAIL_PRICE FROM catalog_books
ORDER BY amount_retailPrice DESC NULLS LAST, book_id ASC LIMIT 5
