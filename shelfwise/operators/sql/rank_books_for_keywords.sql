-- BM25 (k1 = 1.2, b = 0.75) of every stored book for every normalised keyword; the ten best of each.
WITH k AS (SELECT DISTINCT lower(regexp_replace(keyword, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS keyword FROM user_searches),
kw AS (SELECT DISTINCT keyword, unnest(regexp_extract_all(strip_accents(keyword), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM k WHERE keyword <> ''),
b AS (SELECT book_id, regexp_extract_all(lower(strip_accents(concat_ws(' ', nullif(book_title, 'NA'), nullif(book_subtitle, 'NA'), nullif(book_authors, 'NA'), nullif(categories, 'NA'), nullif(book_description, 'NA')))), '[\p{L}\p{M}\p{Nd}]+') AS words FROM catalog_books),
a AS (SELECT count(*) AS books, avg(len(words)) AS mean_length FROM b),
p AS (SELECT book_id, len(words) AS length, word, count(*) AS n FROM (SELECT book_id, words, unnest(words) AS word FROM b) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM p GROUP BY word),
s AS (SELECT keyword, book_id, round(sum(ln(1 + (books - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + 0.3 + 0.9 * length / mean_length)), 6) AS score
      FROM kw JOIN p USING (word) JOIN d USING (word), a GROUP BY ALL)
SELECT keyword, rank, book_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY score DESC, book_id) AS rank FROM s) WHERE rank <= 10
