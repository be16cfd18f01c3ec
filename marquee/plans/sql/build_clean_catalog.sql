-- The stored clean catalog: the same rows as the cleaning job.
SELECT * FROM {clean_catalog}
