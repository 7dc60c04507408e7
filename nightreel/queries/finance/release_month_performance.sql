-- uses: films_financial
SELECT
    release_month,
    count(*) AS films,
    avg(revenue) AS avg_revenue,
    avg(roi) AS avg_roi,
    count(*) FILTER (roi <= 10000) AS adjusted_films,
    avg(revenue) FILTER (roi <= 10000) AS adjusted_avg_revenue,
    avg(roi) FILTER (roi <= 10000) AS adjusted_avg_roi
FROM films_financial
GROUP BY release_month
