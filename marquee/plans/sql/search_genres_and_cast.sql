-- Movies with both genres and the cast member, best rated first.
SELECT *, string_split(genres, '|') AS genres_array, string_split("cast", '|') AS cast_array
FROM {clean_catalog}
WHERE list_contains(string_split(genres, '|'), 'Science Fiction')
  AND list_contains(string_split(genres, '|'), 'Action')
  AND list_contains(string_split("cast", '|'), 'Rex Calloway')
ORDER BY vote_average DESC NULLS LAST, id
