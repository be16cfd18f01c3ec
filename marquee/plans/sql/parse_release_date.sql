-- Release-date text parsed to a date; anything unparseable gives NULL.
SELECT id, loaded_at,
       CASE WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}')
                THEN CAST(try_strptime(regexp_replace(release_date, '^\s+|\s+$', '', 'g') || '-1', '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(release_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}')
                THEN CAST(try_strptime(regexp_replace(release_date, '^\s+|\s+$', '', 'g') || '-1-1', '%Y-%m-%d') AS DATE)
       END AS release_date
FROM movie_records
