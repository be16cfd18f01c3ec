-- Mean revenue and movie count per release year, NULL year first.
SELECT CAST(year(release_date) AS INTEGER) AS year,
       CAST(sum(CAST(round(revenue_musd * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000.0 / count(revenue_musd) AS avg_revenue,
       count(*) AS movie_count
FROM {clean_catalog}
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
