-- One ROI value per movie and genre item, NULL ROIs dropped.
SELECT g.genre AS genres, c.revenue_musd / c.budget_musd AS roi
FROM {clean_catalog} c, unnest(string_split(c.genres, '|')) AS g(genre)
WHERE c.revenue_musd / c.budget_musd IS NOT NULL
