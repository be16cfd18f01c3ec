-- The franchise name of each raw record.
SELECT id, loaded_at, belongs_to_collection.name AS belongs_to_collection FROM movie_records
