-- Raw numbers in catalog types: 32-bit id, money and popularity as double.
SELECT loaded_at, TRY_CAST(id AS INTEGER) AS id_int, CAST(budget AS DOUBLE) AS budget,
       CAST(revenue AS DOUBLE) AS revenue, CAST(popularity AS DOUBLE) AS popularity
FROM movie_records
