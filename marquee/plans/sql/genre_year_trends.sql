-- Per release year and genre item: mean revenue and movie count, undated movies first.
WITH items AS (
    SELECT DISTINCT c.id, CAST(year(c.release_date) AS INTEGER) AS year, g.genre, c.revenue_musd
    FROM {clean_catalog} c, unnest(string_split(c.genres, '|')) AS g(genre)
)
SELECT year, genre,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS avg_revenue,
       count(*) AS movie_count
FROM items
GROUP BY year, genre
ORDER BY year NULLS FIRST, genre
