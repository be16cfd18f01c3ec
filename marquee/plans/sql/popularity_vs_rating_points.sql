-- Rating-against-popularity scatter points, sized by vote count.
SELECT popularity, vote_average, vote_count, CAST(vote_count AS DOUBLE) / 10.0 AS point_size FROM (
    SELECT * FROM {clean_catalog}
    WHERE popularity IS NOT NULL AND NOT isnan(popularity) AND vote_average IS NOT NULL AND NOT isnan(vote_average)
      AND vote_count IS NOT NULL
    ORDER BY id LIMIT 5000
)
