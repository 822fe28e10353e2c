-- Individual authors with books in three consecutive years.
WITH y AS (
  SELECT DISTINCT unnest(authors) AS author, CAST(year AS INTEGER) AS y FROM catalog_books
  WHERE regexp_full_match(year, '[0-9]{4}')),
k AS (SELECT lower(strip_accents(author)) AS k, y, min(author) AS shown FROM y
      WHERE author IS NOT NULL GROUP BY 1, 2)
SELECT min(a.shown) AS AUTHOR FROM k a
WHERE a.k IN (SELECT k1.k FROM k k1 JOIN k k2 ON k1.k = k2.k AND k2.y = k1.y + 1
                                JOIN k k3 ON k1.k = k3.k AND k3.y = k1.y + 2)
GROUP BY a.k
