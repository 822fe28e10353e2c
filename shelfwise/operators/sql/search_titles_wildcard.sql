-- Titles matching %r_n% ignoring case.
SELECT book_title AS BOOKS FROM catalog_books WHERE book_title ILIKE '%r_n%'
