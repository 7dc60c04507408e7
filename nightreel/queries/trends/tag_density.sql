-- uses: film_genre_bridge
SELECT
    *,
    (tags + tv_movie_films) / nullif(films, 0) AS tags_per_film,
    co_genre_tags / nullif(films, 0) AS co_genres_per_film
FROM (
    SELECT
        (SELECT count(*) FROM films_clean) AS films,
        count(*) AS tags,
        count(DISTINCT film_id) AS tagged_films,
        count(*) FILTER (genre_id <> 27) AS co_genre_tags,
        (
            SELECT count(*)
            FROM films_clean
            WHERE regexp_matches('|' || genre_ids || '|', '\|$space*10770$space*\|')
        ) AS tv_movie_films
    FROM film_genre_bridge
)
