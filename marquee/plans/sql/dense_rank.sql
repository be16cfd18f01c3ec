-- Dense rank of every catalog movie by revenue, highest first, NULL last.
SELECT id, revenue_musd, CAST(dense_rank() OVER (ORDER BY revenue_musd DESC NULLS LAST) AS INTEGER) AS rank
FROM {clean_catalog}
