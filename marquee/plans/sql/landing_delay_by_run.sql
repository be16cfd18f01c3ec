-- Per fetch run: landed movie responses (each response_id once) and how late they landed.
WITH landed AS (
    SELECT request_id, response_id, max(epoch_us(landed_at) - epoch_us(fetched_at)) AS delay_us
    FROM movie_responses GROUP BY request_id, response_id
),
d AS (
    SELECT r.run_id, l.delay_us FROM landed l JOIN fetch_requests r ON l.request_id = r.request_id
)
SELECT run_id,
       count(*) AS responses,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_responses,
       count(*) FILTER (WHERE delay_us > 86400000000) AS day_late_responses,
       max(delay_us) / 1e6 AS max_delay_seconds,
       sum(delay_us) / count(delay_us) / 1e6 AS mean_delay_seconds
FROM d GROUP BY run_id
