-- uses: films_financial, rt_clean_movies
SELECT f.*, coalesce(t.tier, 'unknown') AS tier
FROM films_financial f
LEFT JOIN rt_clean_movies m ON m.title = f.title AND release_date_year = nullif(release_year, 0)
LEFT JOIN distributor_tiers t ON t.distributor = m.distributor
