-- uses: distinct_genres, dated_events
WITH films AS (
    SELECT release_year, list(genre_name) AS names
    FROM films_clean
    LEFT JOIN distinct_genres USING (id)
    WHERE day IS NOT NULL
    GROUP BY id, release_year
),
cases AS (
    SELECT
        event_id,
        genre_name,
        release_year BETWEEN start_year AND last_year AS is_during,
        list_contains(names, genre_name) AS has_genre
    FROM films, dated_events, (SELECT DISTINCT unnest(f.names) AS genre_name FROM films f)
    WHERE genre_name <> 'Horror'
)
SELECT
    event_id,
    genre_name,
    count(*) FILTER (is_during) AS event_films,
    count(*) FILTER (is_during AND has_genre) AS genre_films,
    100 * avg(has_genre::INT) FILTER (is_during) AS during_pct,
    100 * avg(has_genre::INT) FILTER (NOT is_during) AS outside_pct,
    during_pct / nullif(outside_pct, 0) AS lift
FROM cases
GROUP BY event_id, genre_name
