-- Named publisher groups with the highest mean rating, ties kept.
WITH g AS (
  SELECT min(publisher) AS PUBLISHER, sum(averageRating) AS s, count(averageRating) AS c
  FROM catalog_books GROUP BY lower(strip_accents(publisher))
  HAVING lower(strip_accents(min(publisher))) <> 'na' AND count(averageRating) > 0)
SELECT PUBLISHER, CAST(round(CAST(s AS DOUBLE) / c, 6) AS DECIMAL(14,6)) AS AVERAGE_RATING FROM g
WHERE s / c = (SELECT max(s / c) FROM g)
