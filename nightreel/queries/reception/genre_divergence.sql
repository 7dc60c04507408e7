-- uses: reception_rows, film_genre_bridge
SELECT *, row_number() OVER (ORDER BY avg_delta DESC, genre_name)::INT AS delta_rank
FROM (
    SELECT genre_name, $score_measures, count(DISTINCT id) AS distinct_films
    FROM reception_rows
    JOIN film_genre_bridge ON film_id = id
    GROUP BY genre_name
)
