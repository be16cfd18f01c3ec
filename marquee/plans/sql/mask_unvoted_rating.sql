-- The rating hidden where nobody voted.
SELECT id, loaded_at, CASE WHEN vote_count <> 0 THEN vote_average END AS vote_average FROM movie_records
