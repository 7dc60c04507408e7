-- uses: rt_clean_movies, rt_clean_reviews
SELECT
    m.rt_id,
    title,
    release_date_year,
    tomatometer,
    count(r.rt_id) AS reviews,
    count(*) FILTER (review_state = 'fresh') AS fresh,
    count(*) FILTER (review_state = 'rotten') AS rotten,
    count(DISTINCT critic_name) AS critics,
    100 * fresh / nullif(fresh + rotten, 0) AS fresh_pct,
    avg(normalized_score) AS avg_score,
    tomatometer - fresh_pct AS meter_gap
FROM rt_clean_movies m
LEFT JOIN rt_clean_reviews r ON r.rt_id = m.rt_id
GROUP BY m.rt_id, title, release_date_year, tomatometer
