-- The clean 22-column catalog over movie_records, stated in DuckDB SQL.
WITH keyed AS (
    SELECT *, TRY_CAST(id AS INTEGER) AS key_id FROM movie_records
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY loaded_at DESC, title DESC NULLS LAST) AS rn
        FROM keyed
    ) WHERE rn = 1
),
derived AS (
    SELECT
        key_id AS id,
        title,
        CASE WHEN tagline IN ('No Data', 'N/A', 'n/a', 'NA', 'None', 'null', 'NULL', 'Unknown', '') THEN NULL ELSE tagline END AS tagline,
        CASE WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}')
                 THEN CAST(try_strptime(regexp_replace(release_date, '^\s+|\s+$', '', 'g') || '-1', '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
                 THEN CAST(try_strptime(regexp_replace(release_date, '^\s+|\s+$', '', 'g') || '-1-1', '%Y-%m-%d') AS DATE)
        END AS release_date,
        CASE WHEN genres IS NULL THEN NULL ELSE array_to_string(list_transform(genres, lambda x: x.name), '|') END AS genres,
        belongs_to_collection.name AS belongs_to_collection,
        original_language,
        CAST(NULLIF(budget, 0) AS DOUBLE) / 1000000.0 AS budget_musd,
        CAST(NULLIF(revenue, 0) AS DOUBLE) / 1000000.0 AS revenue_musd,
        CASE WHEN production_companies IS NULL THEN NULL
             ELSE array_to_string(list_transform(production_companies, lambda x: x.name), '|') END AS production_companies,
        production_countries,
        vote_count,
        CASE WHEN vote_count <> 0 THEN vote_average END AS vote_average,
        CAST(popularity AS DOUBLE) AS popularity,
        NULLIF(runtime, 0) AS runtime,
        CASE WHEN overview IN ('No Data', 'N/A', 'n/a', 'NA', 'None', 'null', 'NULL', 'Unknown', '') THEN NULL ELSE overview END AS overview,
        CASE WHEN spoken_languages IS NULL THEN NULL
             ELSE array_to_string(list_transform(spoken_languages, lambda x: x.name), '|') END AS spoken_languages,
        poster_path,
        coalesce(array_to_string(list_transform(credits."cast", lambda x: x.name), '|'), '') AS "cast",
        CAST(len(credits."cast") AS INTEGER) AS cast_size,
        list_filter(credits.crew, lambda x: x.job = 'Director')[1].name AS director,
        CAST(len(credits.crew) AS INTEGER) AS crew_size,
        status,
        NULLIF(revenue, 0) AS revenue_n,
        NULLIF(budget, 0) AS budget_n,
        genres AS genres_raw,
        production_companies AS production_companies_raw,
        credits
    FROM latest
),
counted AS (
    SELECT *,
        (CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN revenue_n IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN budget_n IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN popularity IS NOT NULL AND NOT isnan(popularity) THEN 1 ELSE 0 END)
      + (CASE WHEN runtime IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN title IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN vote_count IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN release_date IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN vote_average IS NOT NULL AND NOT isnan(vote_average) THEN 1 ELSE 0 END)
      + (CASE WHEN tagline IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN overview IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN poster_path IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN original_language IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN production_countries IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN credits IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN genres_raw IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN production_companies_raw IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN belongs_to_collection IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN spoken_languages IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN genres IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN production_companies IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN "cast" IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN cast_size IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN director IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN crew_size IS NOT NULL THEN 1 ELSE 0 END)
      + (CASE WHEN budget_musd IS NOT NULL AND NOT isnan(budget_musd) THEN 1 ELSE 0 END)
      + (CASE WHEN revenue_musd IS NOT NULL AND NOT isnan(revenue_musd) THEN 1 ELSE 0 END) AS n_known
    FROM derived
)
SELECT id, title, tagline, release_date, genres, belongs_to_collection, original_language,
       budget_musd, revenue_musd, production_companies, production_countries, vote_count,
       vote_average, popularity, runtime, overview, spoken_languages, poster_path,
       "cast", cast_size, director, crew_size
FROM counted
WHERE id IS NOT NULL AND title IS NOT NULL AND status = 'Released' AND n_known >= 10
