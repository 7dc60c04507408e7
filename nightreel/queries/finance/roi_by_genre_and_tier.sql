-- uses: films_financial, distinct_genres
SELECT genre_name, budget_tier, $roi_measures
FROM films_financial
JOIN distinct_genres USING (id)
GROUP BY genre_name, budget_tier
