-- Catalog rows that the records loaded since April 2026 added, removed or changed, with the columns that differ.
WITH old_catalog AS (
    WITH movie_records AS (
        SELECT * FROM main.movie_records WHERE loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    )
    SELECT * FROM {clean_catalog}
),
new_catalog AS (SELECT * FROM {clean_catalog}),
compared AS (
    SELECT coalesce(o.id, n.id) AS id,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter([
        CASE WHEN o."title" IS DISTINCT FROM n."title" THEN 'title' END,
        CASE WHEN o."tagline" IS DISTINCT FROM n."tagline" THEN 'tagline' END,
        CASE WHEN o."release_date" IS DISTINCT FROM n."release_date" THEN 'release_date' END,
        CASE WHEN o."genres" IS DISTINCT FROM n."genres" THEN 'genres' END,
        CASE WHEN o."belongs_to_collection" IS DISTINCT FROM n."belongs_to_collection" THEN 'belongs_to_collection' END,
        CASE WHEN o."original_language" IS DISTINCT FROM n."original_language" THEN 'original_language' END,
        CASE WHEN o."budget_musd" IS DISTINCT FROM n."budget_musd" THEN 'budget_musd' END,
        CASE WHEN o."revenue_musd" IS DISTINCT FROM n."revenue_musd" THEN 'revenue_musd' END,
        CASE WHEN o."production_companies" IS DISTINCT FROM n."production_companies" THEN 'production_companies' END,
        CASE WHEN o."production_countries" IS DISTINCT FROM n."production_countries" THEN 'production_countries' END,
        CASE WHEN o."vote_count" IS DISTINCT FROM n."vote_count" THEN 'vote_count' END,
        CASE WHEN o."vote_average" IS DISTINCT FROM n."vote_average" THEN 'vote_average' END,
        CASE WHEN o."popularity" IS DISTINCT FROM n."popularity" THEN 'popularity' END,
        CASE WHEN o."runtime" IS DISTINCT FROM n."runtime" THEN 'runtime' END,
        CASE WHEN o."overview" IS DISTINCT FROM n."overview" THEN 'overview' END,
        CASE WHEN o."spoken_languages" IS DISTINCT FROM n."spoken_languages" THEN 'spoken_languages' END,
        CASE WHEN o."poster_path" IS DISTINCT FROM n."poster_path" THEN 'poster_path' END,
        CASE WHEN o."cast" IS DISTINCT FROM n."cast" THEN 'cast' END,
        CASE WHEN o."cast_size" IS DISTINCT FROM n."cast_size" THEN 'cast_size' END,
        CASE WHEN o."director" IS DISTINCT FROM n."director" THEN 'director' END,
        CASE WHEN o."crew_size" IS DISTINCT FROM n."crew_size" THEN 'crew_size' END
        ], lambda c: c IS NOT NULL) AS differing
    FROM old_catalog o FULL JOIN new_catalog n ON o.id = n.id
)
SELECT id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM compared
WHERE change <> 'changed' OR len(differing) > 0
