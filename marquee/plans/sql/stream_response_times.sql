-- Per hour, how long the movie service took to answer first attempts.
WITH calls AS (
    SELECT DISTINCT response_id, request_id, fetched_at FROM movie_responses WHERE attempt = 1
),
timed AS (
    SELECT fetched_at, CAST(epoch_us(fetched_at) - epoch_us(requested_at) AS DOUBLE) / 1000000 AS seconds
    FROM calls JOIN fetch_requests USING (request_id)
)
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS n_calls, count_if(seconds > 1) AS n_slow,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY 1
