-- uses: films_clean, imdb_integrate_ratings, horror_listings
SELECT
    source,
    title,
    release_year,
    count(*) AS records,
    count(DISTINCT id) AS distinct_ids,
    if(release_year = 0, 'unknown_year', 'same_year') AS kind
FROM (
    SELECT 'tmdb' AS source, title, release_year, id::VARCHAR AS id FROM films_clean
    UNION ALL
    SELECT 'imdb', title, release_date_year, imdb_id FROM imdb_integrate_ratings
    UNION ALL
    SELECT 'rt', title, release_date_year, rt_id FROM horror_listings
)
WHERE title IS NOT NULL
GROUP BY source, title, release_year
HAVING count(*) > 1
