-- Best mean rating among publisher groups with more than ten rows.
SELECT min(publisher) AS PUBLISHER, CAST(round(avg(averageRating), 6) AS DECIMAL(14,6)) AS AVERAGE_RATING,
       count(book_title) AS NUMBER_OF_BOOKS
FROM catalog_books GROUP BY lower(strip_accents(publisher)) HAVING count(*) > 10
ORDER BY avg(averageRating) DESC NULLS LAST, PUBLISHER ASC LIMIT 1
