-- Crew size and first credited director of each raw record.
SELECT id, loaded_at, CAST(len(credits.crew) AS INTEGER) AS crew_size,
       list_filter(credits.crew, lambda x: x.job = 'Director')[1].name AS director
FROM movie_records
