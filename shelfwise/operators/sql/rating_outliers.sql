-- Ratings more than two sample standard deviations from the mean.
WITH s AS (SELECT avg(averageRating) AS m, stddev_samp(averageRating) AS sd, count(averageRating) AS n
           FROM catalog_books)
SELECT book_title AS BOOKS, averageRating AS AVERAGE_RATING, ratingsCount AS RATINGS_COUNT
FROM catalog_books, s
WHERE s.n >= 2 AND (averageRating < m - 2 * sd OR averageRating > m + 2 * sd)
