-- Movies with the actor and the director, shortest first.
SELECT title, director, "cast", runtime, vote_average
FROM {clean_catalog}
WHERE list_contains(string_split("cast", '|'), 'Ines Marlowe') AND director = 'Viktor Anselm'
ORDER BY runtime ASC NULLS FIRST, id
