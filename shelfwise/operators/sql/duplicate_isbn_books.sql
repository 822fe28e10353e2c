-- ISBN-13 values held by several book ids.
SELECT industryIdentifiers AS isbn, count(*) AS book_count, list_sort(list(book_id)) AS book_ids
FROM catalog_books WHERE industryIdentifiers <> 'NA' GROUP BY industryIdentifiers HAVING count(*) >= 2
