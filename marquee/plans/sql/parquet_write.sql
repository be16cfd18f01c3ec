-- movie_records read back after being stored.
SELECT * FROM movie_records
