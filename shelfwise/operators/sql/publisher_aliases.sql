-- Publisher groups with several spellings: spellings and their counts, most used first.
WITH e AS (SELECT publisher, count(*) AS n FROM catalog_books GROUP BY publisher)
SELECT min(publisher) AS publisher, sum(n) AS book_count, count(*) AS spelling_count,
       list(publisher ORDER BY n DESC, publisher ASC) AS spellings,
       list(n ORDER BY n DESC, publisher ASC) AS spelling_books
FROM e GROUP BY lower(strip_accents(publisher))
HAVING count(*) > 1 AND lower(strip_accents(min(publisher))) <> 'na'
