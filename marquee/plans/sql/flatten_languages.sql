-- Spoken languages' own names joined with a pipe.
SELECT id, loaded_at,
       CASE WHEN spoken_languages IS NULL THEN NULL
            ELSE array_to_string(list_transform(spoken_languages, lambda x: x.name), '|') END AS spoken_languages
FROM movie_records
