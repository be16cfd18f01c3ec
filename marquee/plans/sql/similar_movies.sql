-- For every catalog movie, its ten most similar others by shared people, franchise and genres.
WITH catalog AS (SELECT * FROM {clean_catalog}),
features AS (
    SELECT DISTINCT id, kind, item FROM (
        SELECT id, 'genre' AS kind, unnest(string_split(genres, '|')) AS item FROM catalog
        UNION ALL SELECT id, 'cast', unnest(string_split("cast", '|')) FROM catalog
        UNION ALL SELECT id, 'director', director FROM catalog
        UNION ALL SELECT id, 'franchise', belongs_to_collection FROM catalog
    ) WHERE item <> ''
),
sizes AS (SELECT id, count(*) AS n FROM features GROUP BY id),
pairs AS (
    SELECT a.id, b.id AS similar_id, count(*) AS shared
    FROM features a JOIN features b ON a.kind = b.kind AND a.item = b.item AND a.id <> b.id
    GROUP BY ALL HAVING count_if(a.kind <> 'genre') > 0
),
scored AS (
    SELECT p.id, similar_id, CAST(shared AS DOUBLE) / (a.n + b.n - shared) AS similarity
    FROM pairs p JOIN sizes a ON a.id = p.id JOIN sizes b ON b.id = p.similar_id
)
SELECT id, CAST(position AS INTEGER) AS position, similar_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id) AS position FROM scored)
WHERE position <= 10
