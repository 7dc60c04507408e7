-- uses: rt_clean_movies
SELECT
    rt_id,
    title,
    'Missing Release Year' AS error_type,
    'release_date unparseable or null — join on title+year will fail' AS details
FROM rt_clean_movies
WHERE release_date_year = 0
