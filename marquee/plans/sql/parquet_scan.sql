-- The stored clean catalog read back.
SELECT * FROM {clean_catalog}
