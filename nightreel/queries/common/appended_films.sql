-- uses: tmdb_discovered_films, tmdb_flatten_details
SELECT
    f.* EXCLUDE (sweep, fetch_no) REPLACE (array_to_string(genre_ids, '|') AS genre_ids),
    d.* EXCLUDE film_id
FROM tmdb_discovered_films f
LEFT JOIN tmdb_flatten_details d ON film_id = id
WHERE id NOT IN (SELECT id FROM tmdb_films)
