-- Catalog movies whose surviving raw record credits two or more directors.
WITH keyed AS (SELECT *, TRY_CAST(id AS INTEGER) AS key_id FROM movie_records),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY loaded_at DESC, title DESC NULLS LAST) AS rn FROM keyed
    ) WHERE rn = 1
),
d AS (
    SELECT c.id, c.title, c.director, list_filter(l.credits.crew, lambda x: x.job = 'Director') AS dirs
    FROM {clean_catalog} c JOIN latest l ON l.key_id = c.id
)
SELECT id, title, director,
       list_filter(list_transform(dirs, lambda x: x.name), lambda n: n IS NOT NULL) AS directors,
       CAST(len(dirs) AS INTEGER) AS n_directors
FROM d WHERE len(dirs) >= 2
