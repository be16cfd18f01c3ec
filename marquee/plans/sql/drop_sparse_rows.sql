-- Raw records with at least 10 known values among the 20 raw columns.
SELECT * FROM movie_records
WHERE (CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN revenue IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN budget IS NOT NULL THEN 1 ELSE 0 END)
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
    + (CASE WHEN status IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN production_companies IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN production_countries IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN spoken_languages IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN belongs_to_collection IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN genres IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN credits IS NOT NULL THEN 1 ELSE 0 END) >= 10
