-- Profit and gross ROI per catalog movie.
SELECT id, budget_musd, revenue_musd, revenue_musd - budget_musd AS profit,
       CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
FROM {clean_catalog}
