-- Ids that share a movie with another id, through any chain of equal titles and release dates.
WITH RECURSIVE dated AS (
    SELECT DISTINCT id, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title, regexp_replace(release_date, '^\s+|\s+$', '', 'g') AS day
    FROM movie_records WHERE id IS NOT NULL
),
named AS (
    SELECT DISTINCT id, title,
        CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(day, '%Y-%m-%d')
             WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}') THEN try_strptime(day || '-1', '%Y-%m-%d')
             WHEN regexp_full_match(day, '[0-9]{4}') THEN try_strptime(day || '-1-1', '%Y-%m-%d') END AS released
    FROM dated WHERE title <> ''
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM named a JOIN named b ON a.title = b.title AND a.released = b.released),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS id, min(b) AS movie_key, count(*) AS n_ids FROM reached GROUP BY a HAVING count(*) > 1
