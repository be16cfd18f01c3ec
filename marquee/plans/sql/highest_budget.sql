-- The highest budget leaderboard: 10 rows chosen by metric then id.
WITH kpis AS (
    SELECT *, revenue_musd - budget_musd AS profit,
           CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
    FROM {clean_catalog}
)
SELECT title, genres, budget_musd, CAST(dense_rank() OVER (ORDER BY budget_musd DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY budget_musd DESC NULLS LAST, id) <= 10
