-- uses: film_genre_bridge
SELECT genre_name, count(*) AS tags, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM film_genre_bridge
WHERE genre_id <> 27
GROUP BY genre_name
