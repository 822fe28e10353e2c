-- Rows missing a value per column (null, or 'NA' for text).
SELECT 'book_id' AS column_name, count(*) FILTER (WHERE book_id IS NULL OR book_id = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'search_key' AS column_name, count(*) FILTER (WHERE search_key IS NULL OR search_key = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'book_title' AS column_name, count(*) FILTER (WHERE book_title IS NULL OR book_title = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'book_subtitle' AS column_name, count(*) FILTER (WHERE book_subtitle IS NULL OR book_subtitle = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'book_authors' AS column_name, count(*) FILTER (WHERE book_authors IS NULL OR book_authors = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'publisher' AS column_name, count(*) FILTER (WHERE publisher IS NULL OR publisher = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'book_description' AS column_name, count(*) FILTER (WHERE book_description IS NULL OR book_description = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'industryIdentifiers' AS column_name, count(*) FILTER (WHERE industryIdentifiers IS NULL OR industryIdentifiers = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'text_readingModes' AS column_name, count(*) FILTER (WHERE text_readingModes IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'image_readingModes' AS column_name, count(*) FILTER (WHERE image_readingModes IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'pageCount' AS column_name, count(*) FILTER (WHERE pageCount IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'categories' AS column_name, count(*) FILTER (WHERE categories IS NULL OR categories = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'language' AS column_name, count(*) FILTER (WHERE language IS NULL OR language = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'imageLinks' AS column_name, count(*) FILTER (WHERE imageLinks IS NULL OR imageLinks = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'ratingsCount' AS column_name, count(*) FILTER (WHERE ratingsCount IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'averageRating' AS column_name, count(*) FILTER (WHERE averageRating IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL OR country = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'saleability' AS column_name, count(*) FILTER (WHERE saleability IS NULL OR saleability = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'isEbook' AS column_name, count(*) FILTER (WHERE isEbook IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'amount_listPrice' AS column_name, count(*) FILTER (WHERE amount_listPrice IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'currencyCode_listPrice' AS column_name, count(*) FILTER (WHERE currencyCode_listPrice IS NULL OR currencyCode_listPrice = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'amount_retailPrice' AS column_name, count(*) FILTER (WHERE amount_retailPrice IS NULL) AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'currencyCode_retailPrice' AS column_name, count(*) FILTER (WHERE currencyCode_retailPrice IS NULL OR currencyCode_retailPrice = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'buyLink' AS column_name, count(*) FILTER (WHERE buyLink IS NULL OR buyLink = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL OR year = 'NA') AS missing, count(*) AS rows FROM catalog_books
UNION ALL
SELECT 'authors' AS column_name, count(*) FILTER (WHERE authors IS NULL) AS missing, count(*) AS rows FROM catalog_books
