-- Mean page count per format, 4 decimals.
SELECT isEbook, CAST(round(avg(pageCount), 4) AS DECIMAL(14,4)) AS avg_pages FROM catalog_books GROUP BY isEbook
