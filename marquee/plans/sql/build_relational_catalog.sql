-- One row per cast and crew entry of the catalog's movies, each person under the name last known.
WITH keyed AS (SELECT *, TRY_CAST(id AS INTEGER) AS key_id FROM movie_records),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY loaded_at DESC, title DESC NULLS LAST) AS rn FROM keyed
    ) WHERE rn = 1
),
named AS (
    SELECT loaded_at, unnest(list_transform(credits."cast", lambda x: {'id': x.id, 'name': x.name})) AS person FROM movie_records
    UNION ALL SELECT loaded_at, unnest(list_transform(credits.crew, lambda x: {'id': x.id, 'name': x.name})) FROM movie_records
),
people AS (
    SELECT person_id, name FROM (
        SELECT person.id AS person_id, person.name AS name,
               row_number() OVER (PARTITION BY person.id ORDER BY loaded_at DESC, person.name) AS rn
        FROM named WHERE person.id IS NOT NULL AND person.name <> ''
    ) WHERE rn = 1
),
kept AS (SELECT c.id, l.credits FROM {clean_catalog} c JOIN latest l ON l.key_id = c.id),
entries AS (
    SELECT id AS movie_id, 'cast' AS credit_type, unnest(range(1, len(credits."cast") + 1)) AS position,
           unnest(list_transform(credits."cast", lambda x: {'id': x.id, 'name': x.name, 'role': x.character, 'department': CAST(NULL AS VARCHAR)})) AS entry FROM kept
    UNION ALL
    SELECT id, 'crew', unnest(range(1, len(credits.crew) + 1)),
           unnest(list_transform(credits.crew, lambda x: {'id': x.id, 'name': x.name, 'role': x.job, 'department': x.department})) FROM kept
)
SELECT movie_id, credit_type, CAST(position AS INTEGER) AS position, entry.id AS person_id,
       CASE WHEN entry.id IS NULL THEN entry.name ELSE p.name END AS person_name, entry.role AS role, entry.department AS department
FROM entries LEFT JOIN people p ON p.person_id = entry.id
