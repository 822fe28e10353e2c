-- Top three individual author names: a book counts once per name (ignoring case and accents).
WITH a AS (SELECT book_id, unnest(authors) AS author FROM catalog_books),
per_book AS (SELECT DISTINCT book_id, lower(strip_accents(author)) AS k FROM a WHERE author IS NOT NULL),
shown AS (SELECT lower(strip_accents(author)) AS k, min(author) AS author FROM a
          WHERE author IS NOT NULL GROUP BY 1)
SELECT s.author, count(*) AS book_count FROM per_book p JOIN shown s USING (k)
GROUP BY s.author ORDER BY book_count DESC, s.author ASC LIMIT 3
