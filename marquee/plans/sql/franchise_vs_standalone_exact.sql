-- Franchise against standalone means with the exact lower median ROI.
WITH k AS (
    SELECT *, CASE WHEN belongs_to_collection IS NOT NULL THEN 1 ELSE 0 END AS is_franchise,
           CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
    FROM {clean_catalog}
)
SELECT CAST(is_franchise AS INTEGER) AS is_franchise,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS mean_revenue,
       quantile_disc(roi, 0.5) AS median_roi,
       CAST(sum(CAST(round(budget_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(budget_musd) AS mean_budget,
       avg(popularity) AS mean_popularity,
       avg(vote_average) AS mean_rating
FROM k GROUP BY is_franchise
