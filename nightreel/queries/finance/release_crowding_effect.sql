-- uses: films_financial
SELECT
    budget_tier,
    365 * rivals > 29 * peers AS is_crowded,
    count(*) AS films,
    avg(rivals) AS avg_rivals,
    avg(revenue) AS avg_revenue,
    avg(roi) AS avg_roi,
    count(*) FILTER (roi <= 10000) AS adjusted_films,
    avg(roi) FILTER (roi <= 10000) AS adjusted_avg_roi
FROM (
    SELECT
        f.id,
        f.budget_tier,
        f.revenue,
        f.roi,
        count(*) FILTER (abs(f.day - other.day) <= 14) - 1 AS rivals,
        count(*) - 1 AS peers
    FROM films_financial f
    JOIN films_clean other ON other.day BETWEEN f.day - 182 AND f.day + 182
    GROUP BY ALL
)
GROUP BY ALL
