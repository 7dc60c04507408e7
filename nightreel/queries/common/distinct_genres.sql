-- uses: film_genre_bridge
SELECT DISTINCT film_id AS id, genre_name FROM film_genre_bridge
