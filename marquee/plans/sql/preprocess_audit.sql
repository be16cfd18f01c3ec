-- Row counts after each cleaning stage.
WITH keyed AS (SELECT *, TRY_CAST(id AS INTEGER) AS key_id FROM movie_records),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY loaded_at DESC, title DESC NULLS LAST) AS rn FROM keyed
    ) WHERE rn = 1
)
SELECT (SELECT count(*) FROM movie_records) AS raw_rows,
       count(*) AS after_dedupe,
       count(*) FILTER (WHERE key_id IS NOT NULL AND title IS NOT NULL) AS after_require_keys,
       count(*) FILTER (WHERE key_id IS NOT NULL AND title IS NOT NULL AND status = 'Released') AS after_released,
       (SELECT count(*) FROM {clean_catalog}) AS clean_rows
FROM latest
