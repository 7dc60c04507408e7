-- uses: reception_rows, film_genre_bridge, films_financial
SELECT
    genre_name,
    count(*) AS films,
    avg(critic_audience_delta) AS avg_delta,
    avg(revenue) AS avg_revenue,
    avg(roi) AS avg_roi,
    count(*) FILTER (roi <= 10000) AS adjusted_films,
    avg(roi) FILTER (roi <= 10000) AS adjusted_avg_roi
FROM reception_rows
SEMI JOIN films_financial USING (id)
JOIN film_genre_bridge ON film_id = id AND genre_id <> 27
GROUP BY genre_name
