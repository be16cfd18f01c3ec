-- The lowest profit leaderboard: 10 rows chosen by metric then id.
WITH kpis AS (
    SELECT *, revenue_musd - budget_musd AS profit,
           CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
    FROM {clean_catalog}
)
SELECT title, genres, profit, CAST(dense_rank() OVER (ORDER BY profit ASC NULLS FIRST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY profit ASC NULLS FIRST, id) <= 10
