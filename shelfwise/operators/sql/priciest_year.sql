-- Year group with the highest mean retail price.
SELECT min(year) AS YEAR, CAST(round(avg(amount_retailPrice), 6) AS DECIMAL(14,6)) AS AVERAGE_PRICE FROM catalog_books
GROUP BY lower(strip_accents(year)) HAVING count(amount_retailPrice) > 0
ORDER BY avg(amount_retailPrice) DESC, YEAR ASC LIMIT 1
