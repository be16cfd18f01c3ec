-- Per franchise: movies, dated movies, first and last release year, span and mean gap in years.
SELECT belongs_to_collection,
       count(*) AS movie_count,
       count(release_date) AS dated_movies,
       CAST(min(year(release_date)) AS INTEGER) AS first_year,
       CAST(max(year(release_date)) AS INTEGER) AS last_year,
       CAST(max(year(release_date)) - min(year(release_date)) AS INTEGER) AS span_years,
       CASE WHEN count(release_date) >= 2
            THEN CAST(max(year(release_date)) - min(year(release_date)) AS DOUBLE) / (count(release_date) - 1)
       END AS mean_gap_years
FROM {clean_catalog}
WHERE belongs_to_collection IS NOT NULL
GROUP BY belongs_to_collection
