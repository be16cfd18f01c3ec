-- Revenue-against-budget scatter points, sized by popularity.
SELECT budget_musd, revenue_musd, popularity, vote_average, popularity * 10.0 AS point_size FROM (
    SELECT * FROM {clean_catalog}
    WHERE budget_musd IS NOT NULL AND NOT isnan(budget_musd) AND revenue_musd IS NOT NULL AND NOT isnan(revenue_musd)
      AND popularity IS NOT NULL AND NOT isnan(popularity) AND vote_average IS NOT NULL AND NOT isnan(vote_average)
    ORDER BY id LIMIT 5000
)
