-- Raw records having both an id and a title.
SELECT * FROM movie_records WHERE id IS NOT NULL AND title IS NOT NULL
