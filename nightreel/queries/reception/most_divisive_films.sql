-- uses: reception_films, distinct_genres
SELECT
    genre_name,
    if(critic_audience_delta > 0, 'critics', 'audience') AS favoured_by,
    row_number() OVER (
        PARTITION BY genre_name, favoured_by ORDER BY abs(critic_audience_delta) DESC, id
    )::INT AS place,
    id, title, tomatometer, audience_score, critic_audience_delta
FROM reception_films
JOIN distinct_genres USING (id)
WHERE critic_audience_delta <> 0
QUALIFY place <= 5
