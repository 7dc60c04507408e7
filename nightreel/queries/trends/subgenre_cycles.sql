-- uses: distinct_genres, co_genre_share
SELECT c.*, b.share_pct AS baseline_pct, c.share_pct / b.share_pct AS lift
FROM (
    SELECT
        decade,
        genre_name,
        count(*) AS films,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share_pct
    FROM films_clean
    JOIN distinct_genres USING (id)
    WHERE day IS NOT NULL AND genre_name <> 'Horror'
    GROUP BY decade, genre_name
) c
JOIN co_genre_share b USING (genre_name)
