-- Per franchise: movie count, total and mean budget and revenue, mean rating.
SELECT belongs_to_collection, count(*) AS movie_count,
       CAST(sum(CAST(round(budget_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_budget,
       CAST(sum(CAST(round(budget_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(budget_musd) AS mean_budget,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_revenue,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS mean_revenue,
       avg(vote_average) AS mean_rating
FROM {clean_catalog}
WHERE belongs_to_collection IS NOT NULL
GROUP BY belongs_to_collection
ORDER BY total_revenue DESC NULLS LAST, belongs_to_collection
