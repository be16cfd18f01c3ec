-- Per cast name: movies listing it, total revenue, mean rating.
WITH items AS (
    SELECT DISTINCT c.id, n.name, c.revenue_musd, c.vote_average
    FROM {clean_catalog} c, unnest(string_split(c."cast", '|')) AS n(name)
    WHERE n.name <> ''
)
SELECT name, count(*) AS movie_count,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_revenue,
       avg(vote_average) AS mean_rating
FROM items GROUP BY name
ORDER BY total_revenue DESC NULLS LAST, name
