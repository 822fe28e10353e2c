-- One row per book at the highest rating with a named publisher.
SELECT publisher AS PUBLISHER, averageRating AS AVERAGE_RATING FROM catalog_books
WHERE averageRating = (SELECT max(averageRating) FROM catalog_books)
  AND lower(strip_accents(publisher)) <> 'na'
