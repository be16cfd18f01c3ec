-- The latest-loaded raw record per id (NULL ids one group).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, title DESC NULLS LAST) AS rn
    FROM movie_records
) WHERE rn = 1
