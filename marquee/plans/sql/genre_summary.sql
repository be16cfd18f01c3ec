-- Per genre item: movie count, total and mean revenue, mean rating.
WITH items AS (
    SELECT DISTINCT c.id, g.genre, c.revenue_musd, c.vote_average
    FROM {clean_catalog} c, unnest(string_split(c.genres, '|')) AS g(genre)
)
SELECT genre, count(*) AS movie_count,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_revenue,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS mean_revenue,
       avg(vote_average) AS mean_rating
FROM items GROUP BY genre
