-- Pipe-joined cast names and the cast size of each raw record.
SELECT id, loaded_at,
       coalesce(array_to_string(list_transform(credits."cast", lambda x: x.name), '|'), '') AS "cast",
       CAST(len(credits."cast") AS INTEGER) AS cast_size
FROM movie_records
