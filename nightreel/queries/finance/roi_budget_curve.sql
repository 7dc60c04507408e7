-- uses: films_financial
SELECT
    band,
    min(budget) AS min_budget,
    max(budget) AS max_budget,
    avg(revenue) AS avg_revenue,
    $roi_measures
FROM (
    SELECT *, (1 + 20 * (rank() OVER (ORDER BY budget) - 1) // count(*) OVER ())::INT AS band
    FROM films_financial
)
GROUP BY band
