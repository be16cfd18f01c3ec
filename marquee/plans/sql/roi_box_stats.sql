-- Per-genre ROI box statistics: interpolated quartiles, 1.5 IQR whiskers, outliers.
WITH r AS (
    SELECT g.genre AS genre, c.revenue_musd / c.budget_musd AS roi
    FROM {clean_catalog} c, unnest(string_split(c.genres, '|')) AS g(genre)
    WHERE c.revenue_musd / c.budget_musd IS NOT NULL
),
q AS (
    SELECT genre, count(*) AS n, quantile_cont(roi, 0.25) AS q1, quantile_cont(roi, 0.5) AS median,
           quantile_cont(roi, 0.75) AS q3
    FROM r GROUP BY genre
),
w AS (
    SELECT q.genre,
           least(min(r.roi) FILTER (WHERE r.roi >= q.q1 - 1.5 * (q.q3 - q.q1)), any_value(q.q1)) AS whisker_low,
           greatest(max(r.roi) FILTER (WHERE r.roi <= q.q3 + 1.5 * (q.q3 - q.q1)), any_value(q.q3)) AS whisker_high
    FROM q JOIN r USING (genre) GROUP BY q.genre
)
SELECT q.genre, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM r WHERE r.genre = q.genre AND (r.roi < w.whisker_low OR r.roi > w.whisker_high)) AS n_outliers
FROM q JOIN w USING (genre)
