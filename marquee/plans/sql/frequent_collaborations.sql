-- Groups of two to four people who are together in at least three catalog movies.
WITH catalog AS (SELECT id, "cast", director FROM {clean_catalog}),
credited AS (
    SELECT DISTINCT id, name FROM (
        SELECT id, unnest(string_split("cast", '|')) AS name FROM catalog UNION ALL SELECT id, director FROM catalog
    ) WHERE name <> ''
),
p AS (SELECT id, name FROM credited WHERE name IN (SELECT name FROM credited GROUP BY name HAVING count(*) >= 3)),
pairs AS (SELECT a.id, a.name AS n1, b.name AS n2 FROM p a JOIN p b ON a.id = b.id AND a.name < b.name),
trios AS (SELECT a.id, n1, n2, b.name AS n3 FROM pairs a JOIN p b ON a.id = b.id AND n2 < b.name),
quartets AS (SELECT a.id, n1, n2, n3, b.name AS n4 FROM trios a JOIN p b ON a.id = b.id AND n3 < b.name)
SELECT [n1, n2] AS people, 2 AS n_people, count(*) AS n_movies FROM pairs GROUP BY n1, n2 HAVING count(*) >= 3
UNION ALL SELECT [n1, n2, n3], 3, count(*) FROM trios GROUP BY n1, n2, n3 HAVING count(*) >= 3
UNION ALL SELECT [n1, n2, n3, n4], 4, count(*) FROM quartets GROUP BY n1, n2, n3, n4 HAVING count(*) >= 3
