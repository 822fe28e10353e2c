-- Rating count above the mean rating count.
SELECT book_title AS BOOKS, ratingsCount AS RATINGS_COUNT FROM catalog_books
WHERE ratingsCount > (SELECT avg(ratingsCount) FROM catalog_books)
