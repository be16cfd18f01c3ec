-- Per director: movie count, total revenue, mean rating.
SELECT director, count(*) AS movie_count,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_revenue,
       avg(vote_average) AS mean_rating
FROM {clean_catalog}
WHERE director IS NOT NULL
GROUP BY director
ORDER BY total_revenue DESC NULLS LAST, director
