-- Top 10 movies by revenue within each genre item.
WITH items AS (
    SELECT DISTINCT g.genre, c.id, c.title, c.revenue_musd
    FROM {clean_catalog} c, unnest(string_split(c.genres, '|')) AS g(genre)
)
SELECT genre, id, title, revenue_musd,
       CAST(dense_rank() OVER (PARTITION BY genre ORDER BY revenue_musd DESC NULLS LAST) AS INTEGER) AS rank
FROM items
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY revenue_musd DESC NULLS LAST, id) <= 10
