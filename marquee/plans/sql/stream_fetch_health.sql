-- Landed movie-endpoint attempts per fetch hour and HTTP status, each response once.
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start, http_status,
       count(DISTINCT response_id) AS attempts
FROM movie_responses GROUP BY 1, 2
