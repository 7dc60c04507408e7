-- uses: unrated_titles, unclaimed_ratings
WITH title_pairs AS (
    SELECT imdb_id, t.title AS left_title, tconst AS rating_id, r.title AS right_title
    FROM unrated_titles t, unclaimed_ratings r
    WHERE t.title IS NOT NULL AND r.title IS NOT NULL
)
SELECT imdb_id, left_title AS title, rating_id, right_title AS best_match, score
FROM ($scored_title_pairs)
WHERE score >= 75
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY score DESC, rating_id) = 1
