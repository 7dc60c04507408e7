-- uses: films_clean, rt_clean_movies
SELECT
    id,
    f.title,
    release_year,
    m.rt_id,
    m.release_date_year AS rt_year,
    m.release_date_year - release_year AS year_gap
FROM films_clean f
ANTI JOIN rt_clean_movies e ON e.title = f.title AND e.release_date_year = release_year
JOIN rt_clean_movies m ON m.title = f.title AND abs(m.release_date_year - release_year) = 1
WHERE release_year <> 0 AND m.release_date_year <> 0
