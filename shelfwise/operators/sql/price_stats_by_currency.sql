-- Retail price statistics per currency.
SELECT currencyCode_retailPrice AS currency, count(*) AS priced_books,
       min(amount_retailPrice) AS min_price, max(amount_retailPrice) AS max_price,
       CAST(round(avg(amount_retailPrice), 2) AS DECIMAL(14,2)) AS avg_price
FROM catalog_books WHERE currencyCode_retailPrice <> 'NA' AND amount_retailPrice IS NOT NULL
GROUP BY currencyCode_retailPrice
