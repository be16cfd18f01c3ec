-- Per movie id: its distinct loads and the drift of popularity and votes between the first and last.
WITH loads AS (
    SELECT id, loaded_at, max(popularity) AS popularity, max(vote_count) AS vote_count
    FROM movie_records WHERE id IS NOT NULL GROUP BY id, loaded_at
)
SELECT id,
       count(*) AS loads,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       arg_min_null(popularity, loaded_at) AS first_popularity,
       arg_max_null(popularity, loaded_at) AS last_popularity,
       min(popularity) AS min_popularity,
       max(popularity) AS max_popularity,
       arg_min_null(vote_count, loaded_at) AS first_vote_count,
       arg_max_null(vote_count, loaded_at) AS last_vote_count,
       arg_max_null(vote_count, loaded_at) - arg_min_null(vote_count, loaded_at) AS vote_gain
FROM loads GROUP BY id
