-- Dense rank by popularity within each original language.
SELECT id, original_language, popularity,
       CAST(dense_rank() OVER (PARTITION BY original_language ORDER BY popularity DESC NULLS LAST) AS INTEGER) AS rank
FROM {clean_catalog}
