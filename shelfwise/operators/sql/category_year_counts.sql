-- Books per individual category and four-digit year.
WITH parts AS (
  SELECT DISTINCT book_id, year, trim(unnest(string_split(categories, ', '))) AS category
  FROM catalog_books WHERE categories <> 'NA' AND regexp_full_match(year, '[0-9]{4}'))
SELECT category, year, count(*) AS book_count FROM parts WHERE category <> '' GROUP BY category, year
