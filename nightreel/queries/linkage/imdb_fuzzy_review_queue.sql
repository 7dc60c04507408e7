-- uses: nearest_ratings
SELECT imdb_id, t.title, coalesce(best_match, '') AS best_match, coalesce(n.score, 0) AS score
FROM unrated_titles t
LEFT JOIN nearest_ratings n USING (imdb_id)
WHERE t.title IS NOT NULL AND coalesce(n.score, 0) < 80 AND EXISTS (FROM unclaimed_ratings)
