-- uses: films_combined_view
SELECT
    decade,
    count(*) AS films,
    count(*) FILTER (in_imdb) AS with_imdb,
    count(*) FILTER (in_rt) AS with_rt,
    count(*) FILTER (in_imdb AND in_rt) AS with_both,
    count(*) FILTER (NOT in_imdb AND NOT in_rt) AS with_neither,
    count(*) FILTER (view_rows > 1) AS multiplied,
    count(*) FILTER (is_received) AS reception_films
FROM (
    SELECT
        left(v.release_date, 3) || '0s' AS decade,
        count(*) AS view_rows,
        count(imdb_id) > 0 AS in_imdb,
        count(m.title) > 0 AS in_rt,
        bool_or(in_reception) AS is_received
    FROM films_combined_view v
    LEFT JOIN rt_clean_movies m ON m.title = v.title AND release_date_year = nullif(release_year, 0)
    GROUP BY id, decade
)
GROUP BY decade
