-- Requests none of whose attempts landed: what a restarted ingest still fetches.
SELECT request_id, run_id, movie_id FROM fetch_requests
WHERE request_id NOT IN (SELECT request_id FROM movie_responses)
