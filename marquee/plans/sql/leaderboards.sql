-- All ten report leaderboards in one table.
WITH kpis AS (
    SELECT *, revenue_musd - budget_musd AS profit,
           CASE WHEN budget_musd > 0 THEN revenue_musd / budget_musd END AS roi
    FROM {clean_catalog}
)
(SELECT 'highest_revenue' AS board, title, genres, CAST(revenue_musd AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY revenue_musd DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY revenue_musd DESC NULLS LAST, id) <= 10)
UNION ALL
(SELECT 'highest_budget' AS board, title, genres, CAST(budget_musd AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY budget_musd DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY budget_musd DESC NULLS LAST, id) <= 10)
UNION ALL
(SELECT 'highest_profit' AS board, title, genres, CAST(profit AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY profit DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY profit DESC NULLS LAST, id) <= 10)
UNION ALL
(SELECT 'lowest_profit' AS board, title, genres, CAST(profit AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY profit ASC NULLS FIRST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY profit ASC NULLS FIRST, id) <= 10)
UNION ALL
(SELECT 'highest_roi' AS board, title, genres, CAST(roi AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY roi DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis WHERE budget_musd >= 10
QUALIFY row_number() OVER (ORDER BY roi DESC NULLS LAST, id) <= 10)
UNION ALL
(SELECT 'lowest_roi' AS board, title, genres, CAST(roi AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY roi ASC NULLS FIRST) AS INTEGER) AS rank
FROM kpis WHERE budget_musd >= 10
QUALIFY row_number() OVER (ORDER BY roi ASC NULLS FIRST, id) <= 10)
UNION ALL
(SELECT 'most_voted' AS board, title, genres, CAST(vote_count AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY vote_count DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY vote_count DESC NULLS LAST, id) <= 10)
UNION ALL
(SELECT 'highest_rated' AS board, title, genres, CAST(vote_average AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY vote_average DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis WHERE vote_count >= 10
QUALIFY row_number() OVER (ORDER BY vote_average DESC NULLS LAST, id) <= 10)
UNION ALL
(SELECT 'lowest_rated' AS board, title, genres, CAST(vote_average AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY vote_average ASC NULLS FIRST) AS INTEGER) AS rank
FROM kpis WHERE vote_count >= 10
QUALIFY row_number() OVER (ORDER BY vote_average ASC NULLS FIRST, id) <= 10)
UNION ALL
(SELECT 'most_popular' AS board, title, genres, CAST(popularity AS DOUBLE) AS value, CAST(dense_rank() OVER (ORDER BY popularity DESC NULLS LAST) AS INTEGER) AS rank
FROM kpis 
QUALIFY row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) <= 10)
