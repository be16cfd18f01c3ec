-- Genre and company names joined with a pipe, in list order.
SELECT id, loaded_at,
       CASE WHEN genres IS NULL THEN NULL ELSE array_to_string(list_transform(genres, lambda x: x.name), '|') END AS genres,
       CASE WHEN production_companies IS NULL THEN NULL
            ELSE array_to_string(list_transform(production_companies, lambda x: x.name), '|') END AS production_companies
FROM movie_records
