-- Per original language: movie count, total and mean revenue, mean rating.
SELECT original_language, count(*) AS movie_count,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_revenue,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS mean_revenue,
       avg(vote_average) AS mean_rating
FROM {clean_catalog} WHERE original_language IS NOT NULL GROUP BY original_language
