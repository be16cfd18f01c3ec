-- Per request: counted attempts up to the ending one, its status, and the payload it yielded.
WITH att AS (
    SELECT DISTINCT ON (response_id) * FROM movie_responses WHERE attempt BETWEEN 1 AND 5
),
f AS (
    SELECT *,
           coalesce(http_status = 200 AND json_valid(body), false) AS ok200,
           coalesce((http_status = 200 AND json_valid(body)) OR (http_status BETWEEN 400 AND 499 AND http_status <> 429), false) AS terminal
    FROM att
),
e AS (
    SELECT request_id, coalesce(min(attempt) FILTER (WHERE terminal), max(attempt)) AS end_attempt
    FROM f GROUP BY request_id
),
n AS (
    SELECT f.request_id, count(*) AS attempts FROM f JOIN e USING (request_id)
    WHERE f.attempt <= e.end_attempt GROUP BY f.request_id
)
SELECT r.request_id, r.run_id, r.movie_id,
       CAST(coalesce(n.attempts, 0) AS INTEGER) AS attempts,
       fe.http_status,
       CASE WHEN fe.ok200 AND NOT regexp_matches(fe.body, '^\s*(null|false|-?0+(\.0+)?([eE][+-]?[0-9]+)?|""|\{\s*\}|\[\s*\])\s*$')
            THEN fe.body END AS payload
FROM fetch_requests r
LEFT JOIN e USING (request_id)
LEFT JOIN n USING (request_id)
LEFT JOIN f fe ON fe.request_id = r.request_id AND fe.attempt = e.end_attempt
