-- Placeholder overview and tagline text replaced by NULL, per raw record.
SELECT id, loaded_at,
       CASE WHEN overview IN ('No Data', 'N/A', 'n/a', 'NA', 'None', 'null', 'NULL', 'Unknown', '') THEN NULL ELSE overview END AS overview,
       CASE WHEN tagline IN ('No Data', 'N/A', 'n/a', 'NA', 'None', 'null', 'NULL', 'Unknown', '') THEN NULL ELSE tagline END AS tagline
FROM movie_records
