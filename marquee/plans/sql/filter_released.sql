-- Released raw records, without the status column.
SELECT * EXCLUDE (status) FROM movie_records WHERE status = 'Released'
