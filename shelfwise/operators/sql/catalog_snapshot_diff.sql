-- Books that the previous and the current catalogue don't share, with the columns that differ.
WITH d AS (
  SELECT coalesce(n.book_id, p.book_id) AS book_id,
         CASE WHEN p.book_id IS NULL THEN 'added' WHEN n.book_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
         list_filter([
         CASE WHEN p.search_key IS DISTINCT FROM n.search_key THEN 'search_key' END,
         CASE WHEN p.book_title IS DISTINCT FROM n.book_title THEN 'book_title' END,
         CASE WHEN p.book_subtitle IS DISTINCT FROM n.book_subtitle THEN 'book_subtitle' END,
         CASE WHEN p.book_authors IS DISTINCT FROM n.book_authors THEN 'book_authors' END,
         CASE WHEN p.publisher IS DISTINCT FROM n.publisher THEN 'publisher' END,
         CASE WHEN p.book_description IS DISTINCT FROM n.book_description THEN 'book_description' END,
         CASE WHEN p.industryIdentifiers IS DISTINCT FROM n.industryIdentifiers THEN 'industryIdentifiers' END,
         CASE WHEN p.text_readingModes IS DISTINCT FROM n.text_readingModes THEN 'text_readingModes' END,
         CASE WHEN p.image_readingModes IS DISTINCT FROM n.image_readingModes THEN 'image_readingModes' END,
         CASE WHEN p.pageCount IS DISTINCT FROM n.pageCount THEN 'pageCount' END,
         CASE WHEN p.categories IS DISTINCT FROM n.categories THEN 'categories' END,
         CASE WHEN p.language IS DISTINCT FROM n.language THEN 'language' END,
         CASE WHEN p.imageLinks IS DISTINCT FROM n.imageLinks THEN 'imageLinks' END,
         CASE WHEN p.ratingsCount IS DISTINCT FROM n.ratingsCount THEN 'ratingsCount' END,
         CASE WHEN p.averageRating IS DISTINCT FROM n.averageRating THEN 'averageRating' END,
         CASE WHEN p.country IS DISTINCT FROM n.country THEN 'country' END,
         CASE WHEN p.saleability IS DISTINCT FROM n.saleability THEN 'saleability' END,
         CASE WHEN p.isEbook IS DISTINCT FROM n.isEbook THEN 'isEbook' END,
         CASE WHEN p.amount_listPrice IS DISTINCT FROM n.amount_listPrice THEN 'amount_listPrice' END,
         CASE WHEN p.currencyCode_listPrice IS DISTINCT FROM n.currencyCode_listPrice THEN 'currencyCode_listPrice' END,
         CASE WHEN p.amount_retailPrice IS DISTINCT FROM n.amount_retailPrice THEN 'amount_retailPrice' END,
         CASE WHEN p.currencyCode_retailPrice IS DISTINCT FROM n.currencyCode_retailPrice THEN 'currencyCode_retailPrice' END,
         CASE WHEN p.buyLink IS DISTINCT FROM n.buyLink THEN 'buyLink' END,
         CASE WHEN p.year IS DISTINCT FROM n.year THEN 'year' END,
         CASE WHEN p.authors IS DISTINCT FROM n.authors THEN 'authors' END], lambda c: c IS NOT NULL) AS differing
  FROM catalog_previous p FULL JOIN catalog_books n ON p.book_id = n.book_id)
SELECT book_id, status, CASE WHEN status = 'changed' THEN differing ELSE [] END AS changed_columns
FROM d WHERE status <> 'changed' OR len(differing) > 0
