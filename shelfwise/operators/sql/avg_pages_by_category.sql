-- Mean page count per whole category string, rounded half up to a whole number.
SELECT min(categories) AS CATEGORIES, CAST(round(avg(pageCount), 0) AS BIGINT) AS PAGES
FROM catalog_books GROUP BY lower(strip_accents(categories))
HAVING lower(strip_accents(min(categories))) <> 'na'
