-- Zero budget, revenue and runtime as NULL.
SELECT id, loaded_at, NULLIF(budget, 0) AS budget, NULLIF(revenue, 0) AS revenue, NULLIF(runtime, 0) AS runtime
FROM movie_records
