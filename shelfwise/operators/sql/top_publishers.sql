-- Publisher groups (ignoring case and accents) whose size equals the largest named group.
WITH g AS (
  SELECT lower(strip_accents(publisher)) AS k, min(publisher) AS publisher, count(*) AS n
  FROM catalog_books GROUP BY 1)
SELECT publisher, n AS publisher_count FROM g
WHERE n = (SELECT max(n) FROM g WHERE k <> 'na')
