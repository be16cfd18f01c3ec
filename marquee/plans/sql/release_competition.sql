-- Per movie, the other movies of a shared genre that opened at most seven days before or after it.
WITH movies AS (
    SELECT id, release_date, budget_musd, revenue_musd, list_filter(string_split(genres, '|'), lambda x: x <> '') AS genres
    FROM {clean_catalog}
),
dated AS (SELECT * FROM movies WHERE release_date IS NOT NULL AND len(genres) > 0)
SELECT a.id, count(b.id) AS n_competitors, sum(b.budget_musd) AS competing_budget_musd,
       first(b.id ORDER BY b.revenue_musd DESC, b.id) FILTER (b.revenue_musd IS NOT NULL) AS top_competitor_id
FROM dated a LEFT JOIN dated b
  ON a.id <> b.id AND abs(a.release_date - b.release_date) <= 7 AND list_has_any(a.genres, b.genres)
GROUP BY a.id
