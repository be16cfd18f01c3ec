-- Per run: counted attempts, retries, and back-off seconds before each request's ending attempt.
WITH att AS (
    SELECT DISTINCT ON (response_id) * FROM movie_responses WHERE attempt BETWEEN 1 AND 5
),
f AS (
    SELECT *,
           coalesce((http_status = 200 AND json_valid(body)) OR (http_status BETWEEN 400 AND 499 AND http_status <> 429), false) AS terminal,
           CASE WHEN http_status = 429 AND regexp_full_match(coalesce(retry_after, ''), '[0-9]+') THEN CAST(retry_after AS BIGINT)
                ELSE CAST(power(2, attempt - 1) AS BIGINT) END AS wait
    FROM att
),
e AS (
    SELECT request_id, coalesce(min(attempt) FILTER (WHERE terminal), max(attempt)) AS end_attempt
    FROM f GROUP BY request_id
),
per AS (
    SELECT f.request_id, count(*) FILTER (WHERE f.attempt <= e.end_attempt) AS attempts,
           coalesce(sum(f.wait) FILTER (WHERE f.attempt < e.end_attempt), 0) AS wait
    FROM f JOIN e USING (request_id) GROUP BY f.request_id
)
SELECT r.run_id,
       CAST(coalesce(sum(per.attempts), 0) AS BIGINT) AS attempts,
       CAST(coalesce(sum(greatest(per.attempts - 1, 0)), 0) AS BIGINT) AS retries,
       CAST(coalesce(sum(per.wait), 0) AS BIGINT) AS wait_seconds
FROM fetch_requests r LEFT JOIN per USING (request_id)
GROUP BY r.run_id
