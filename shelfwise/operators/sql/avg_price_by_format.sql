-- Mean retail price per known format.
SELECT isEbook AS BOOK_TYPE, CAST(round(avg(amount_retailPrice), 6) AS DECIMAL(14,6)) AS AVERAGE_RETAIL_PRICE
FROM catalog_books WHERE isEbook IS NOT NULL GROUP BY isEbook
