-- Top 10 movies by revenue within each release year (NULL year one group).
WITH y AS (SELECT CAST(year(release_date) AS INTEGER) AS year, id, title, revenue_musd FROM {clean_catalog})
SELECT year, id, title, revenue_musd,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY revenue_musd DESC NULLS LAST) AS INTEGER) AS rank
FROM y
QUALIFY row_number() OVER (PARTITION BY year ORDER BY revenue_musd DESC NULLS LAST, id) <= 10
