-- uses: reception_rows, distinct_genres, rt_clean_reviews
SELECT
    genre_name,
    count(*) FILTER (is_top_critic) AS top_reviews,
    count(*) FILTER (NOT is_top_critic) AS other_reviews,
    avg(normalized_score) FILTER (is_top_critic) AS top_avg,
    avg(normalized_score) FILTER (NOT is_top_critic) AS other_avg,
    top_avg - other_avg AS gap
FROM rt_clean_reviews
JOIN (SELECT DISTINCT rt_id, genre_name FROM reception_rows JOIN distinct_genres USING (id))
    USING (rt_id)
WHERE is_top_critic IS NOT NULL AND normalized_score IS NOT NULL
GROUP BY genre_name
