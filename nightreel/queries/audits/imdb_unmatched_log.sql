-- uses: imdb_integrate_ratings
SELECT
    imdb_id,
    title,
    'Unmatched Record' AS error_type,
    'No rating entry found after exact + fuzzy join' AS details
FROM horror_titles
ANTI JOIN imdb_integrate_ratings USING (imdb_id)
