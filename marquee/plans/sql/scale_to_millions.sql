-- Budget and revenue in millions of USD; zero means unknown.
SELECT id, loaded_at, CAST(NULLIF(budget, 0) AS DOUBLE) / 1000000.0 AS budget_musd,
       CAST(NULLIF(revenue, 0) AS DOUBLE) / 1000000.0 AS revenue_musd
FROM movie_records
