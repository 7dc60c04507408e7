-- uses: reviews_text, rt_clean_movies
SELECT
    id AS rt_id,
    CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN id IN (SELECT h.rt_id FROM horror_listings h) THEN 'deduplicated'
        WHEN id IN (SELECT l.id FROM listings_text l) THEN 'other_genre'
        ELSE 'unlisted'
    END AS reason,
    count(*) AS reviews
FROM reviews_text
ANTI JOIN rt_clean_movies m ON m.rt_id = id
GROUP BY id
