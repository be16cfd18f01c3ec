-- Landed movie-endpoint attempts per run and HTTP status, each response once.
SELECT r.run_id, m.http_status, count(DISTINCT m.response_id) AS attempts
FROM movie_responses m JOIN fetch_requests r USING (request_id)
GROUP BY r.run_id, m.http_status
