-- Per director and genre item: movie count, total revenue, mean rating.
WITH items AS (
    SELECT DISTINCT c.id, c.director, g.genre, c.revenue_musd, c.vote_average
    FROM {clean_catalog} c, unnest(string_split(c.genres, '|')) AS g(genre)
    WHERE c.director IS NOT NULL
)
SELECT director, genre, count(*) AS movie_count,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 AS total_revenue,
       avg(vote_average) AS mean_rating
FROM items
GROUP BY director, genre
ORDER BY total_revenue DESC NULLS LAST, director, genre
