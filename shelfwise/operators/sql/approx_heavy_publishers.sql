-- Named publisher groups above one percent of the catalogue (exact counts).
SELECT min(publisher) AS publisher, count(*) AS approx_count FROM catalog_books
GROUP BY lower(strip_accents(publisher))
HAVING lower(strip_accents(min(publisher))) <> 'na' AND count(*) > 0.01 * (SELECT count(*) FROM catalog_books)
