-- The highest rated leaderboard: 10 rows chosen by metric then id.
WITH kpis AS (
    SELECT *, revenue_musd - budget_musd AS profit,
           CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
    FROM {clean_catalog}
)
SELECT title, genres, vote_average, CAST(dense_rank() OVER (ORDER BY vote_average DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis WHERE vote_count >= 10
QUALIFY row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) <= 10
