-- The clean catalog: one row per surviving movie id, 22 columns.
SELECT * FROM {clean_catalog}
