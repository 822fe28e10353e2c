-- Per search key: format counts and means (2 decimals).
SELECT search_key,
       count(*) FILTER (WHERE isEbook) AS ebook_count,
       count(*) FILTER (WHERE NOT isEbook) AS physical_count,
       CAST(round(avg(pageCount) FILTER (WHERE isEbook), 2) AS DECIMAL(16,2)) AS ebook_avg_pages,
       CAST(round(avg(pageCount) FILTER (WHERE NOT isEbook), 2) AS DECIMAL(16,2)) AS physical_avg_pages,
       CAST(round(avg(amount_retailPrice) FILTER (WHERE isEbook), 2) AS DECIMAL(16,2)) AS ebook_avg_retail_price,
       CAST(round(avg(amount_retailPrice) FILTER (WHERE NOT isEbook), 2) AS DECIMAL(16,2)) AS physical_avg_retail_price
FROM catalog_books GROUP BY search_key
