-- uses: horror_titles, ratings_text
WITH seekers AS (
    SELECT imdb_id, t.title, r.title IS NOT NULL AS is_findable
    FROM horror_titles t JOIN ratings_text r ON tconst = imdb_id
    WHERE t.title IS NOT NULL
),
title_pairs AS (
    SELECT imdb_id, t.title AS left_title, tconst AS rating_id, r.title AS right_title
    FROM seekers t, ratings_text r
    WHERE r.title IS NOT NULL
),
nearest AS (
    SELECT imdb_id, rating_id, score
    FROM ($scored_title_pairs)
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY score DESC, rating_id) = 1
)
SELECT
    threshold::INT AS threshold,
    count(*) FILTER (is_findable) AS findable_titles,
    count(*) FILTER (score >= threshold AND rating_id = imdb_id) AS right_matches,
    count(*) FILTER (score >= threshold AND is_findable AND rating_id <> imdb_id) AS wrong_matches,
    count(*) FILTER (NOT is_findable) AS decoy_titles,
    count(*) FILTER (score >= threshold AND NOT is_findable) AS decoy_matches,
    right_matches / nullif(right_matches + wrong_matches, 0) AS precision,
    right_matches / nullif(findable_titles, 0) AS recall,
    decoy_matches / nullif(decoy_titles, 0) AS decoy_rate,
    threshold = 80 AS is_in_use
FROM seekers LEFT JOIN nearest USING (imdb_id), range(75, 101) AS thresholds(threshold)
GROUP BY threshold
