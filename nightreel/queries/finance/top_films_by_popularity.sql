-- uses: films_clean
SELECT
    row_number() OVER (ORDER BY popularity DESC, id)::INT AS place,
    id, title, release_date, popularity, vote_average, vote_count
FROM films_clean
WHERE popularity IS NOT NULL
QUALIFY place <= 20
