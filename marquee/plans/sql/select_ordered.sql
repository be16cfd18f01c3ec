-- Raw records projected to the catalog columns they have, in catalog order.
SELECT id, title, tagline, release_date, genres, belongs_to_collection, original_language,
       production_companies, production_countries, vote_count, vote_average, popularity, runtime,
       overview, spoken_languages, poster_path
FROM movie_records
