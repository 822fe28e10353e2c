-- Retail more than 20 percent below a positive list price.
SELECT book_title FROM catalog_books
WHERE amount_listPrice > 0 AND amount_retailPrice IS NOT NULL
  AND (amount_listPrice - amount_retailPrice) * 100 > 20 * amount_listPrice
