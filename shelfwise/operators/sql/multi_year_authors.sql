-- Author strings with three or more distinct years whose collated extremes differ by two.
SELECT min(book_authors) AS AUTHORS FROM catalog_books
GROUP BY lower(strip_accents(book_authors))
HAVING count(DISTINCT lower(strip_accents(year))) >= 3
   AND coalesce(TRY_CAST(regexp_extract(max(year COLLATE en), '^[0-9]+') AS BIGINT), 0)
     - coalesce(TRY_CAST(regexp_extract(min(year COLLATE en), '^[0-9]+') AS BIGINT), 0) >= 2
