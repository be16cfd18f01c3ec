-- Franchise and standalone means of revenue, rating and popularity.
SELECT CASE WHEN belongs_to_collection IS NOT NULL THEN 'Franchise' ELSE 'Standalone' END AS type,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS revenue,
       avg(vote_average) AS rating,
       avg(popularity) AS popularity
FROM {clean_catalog}
GROUP BY 1
