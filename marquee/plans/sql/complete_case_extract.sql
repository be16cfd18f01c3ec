-- Up to 5,000 complete (budget, revenue) rows, lowest ids first.
SELECT budget_musd, revenue_musd FROM {clean_catalog}
WHERE budget_musd IS NOT NULL AND NOT isnan(budget_musd) AND revenue_musd IS NOT NULL AND NOT isnan(revenue_musd)
ORDER BY id LIMIT 5000
