-- Every stored search with its matching movies and their place in the search's order.
WITH c AS (SELECT * FROM {clean_catalog}),
m AS (
    SELECT s.search_id, s.sort_column, s.sort_descending, c.*
    FROM saved_searches s, c
    WHERE (s.all_genres IS NULL OR len(s.all_genres) = 0
           OR coalesce(list_has_all(string_split(c.genres, '|'), s.all_genres), false))
      AND (s.cast_name IS NULL OR coalesce(list_contains(string_split(c."cast", '|'), s.cast_name), false))
      AND (s.director IS NULL OR coalesce(c.director = s.director, false))
)
SELECT search_id, id, title,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY
            CASE WHEN sort_column = 'vote_average' AND sort_descending THEN vote_average END DESC NULLS LAST,
            CASE WHEN sort_column = 'vote_average' AND NOT sort_descending THEN vote_average END ASC NULLS FIRST,
            CASE WHEN sort_column = 'runtime' AND sort_descending THEN runtime END DESC NULLS LAST,
            CASE WHEN sort_column = 'runtime' AND NOT sort_descending THEN runtime END ASC NULLS FIRST,
            CASE WHEN sort_column = 'revenue_musd' AND sort_descending THEN revenue_musd END DESC NULLS LAST,
            CASE WHEN sort_column = 'revenue_musd' AND NOT sort_descending THEN revenue_musd END ASC NULLS FIRST,
            CASE WHEN sort_column = 'budget_musd' AND sort_descending THEN budget_musd END DESC NULLS LAST,
            CASE WHEN sort_column = 'budget_musd' AND NOT sort_descending THEN budget_musd END ASC NULLS FIRST,
            CASE WHEN sort_column = 'popularity' AND sort_descending THEN popularity END DESC NULLS LAST,
            CASE WHEN sort_column = 'popularity' AND NOT sort_descending THEN popularity END ASC NULLS FIRST,
            CASE WHEN sort_column = 'vote_count' AND sort_descending THEN vote_count END DESC NULLS LAST,
            CASE WHEN sort_column = 'vote_count' AND NOT sort_descending THEN vote_count END ASC NULLS FIRST,
            CASE WHEN sort_column = 'release_date' AND sort_descending THEN release_date END DESC NULLS LAST,
            CASE WHEN sort_column = 'release_date' AND NOT sort_descending THEN release_date END ASC NULLS FIRST,
            CASE WHEN sort_column = 'title' AND sort_descending THEN title END DESC NULLS LAST,
            CASE WHEN sort_column = 'title' AND NOT sort_descending THEN title END ASC NULLS FIRST,
            CASE WHEN sort_column = 'cast_size' AND sort_descending THEN cast_size END DESC NULLS LAST,
            CASE WHEN sort_column = 'cast_size' AND NOT sort_descending THEN cast_size END ASC NULLS FIRST,
            CASE WHEN sort_column = 'crew_size' AND sort_descending THEN crew_size END DESC NULLS LAST,
            CASE WHEN sort_column = 'crew_size' AND NOT sort_descending THEN crew_size END ASC NULLS FIRST,
            id) AS INTEGER) AS position
FROM m
