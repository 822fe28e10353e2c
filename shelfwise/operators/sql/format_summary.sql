-- E-books against physical books in one row, means half to even.
SELECT count(*) FILTER (WHERE isEbook) AS ebook_count,
       count(*) FILTER (WHERE NOT isEbook) AS physical_count,
       CAST(round_even(avg(pageCount) FILTER (WHERE isEbook), 0) AS BIGINT) AS ebook_avg_pages,
       CAST(round_even(avg(pageCount) FILTER (WHERE NOT isEbook), 0) AS BIGINT) AS physical_avg_pages,
       CAST(round_even(avg(amount_retailPrice) FILTER (WHERE isEbook), 0) AS BIGINT) AS ebook_avg_retail_price,
       CAST(round_even(avg(amount_retailPrice) FILTER (WHERE NOT isEbook), 0) AS BIGINT) AS physical_avg_retail_price
FROM catalog_books
