-- uses: films_financial
SELECT
    budget_tier,
    count(*) AS films,
    min(roi) AS min_roi,
    quantile_cont(roi, 0.25) AS p25_roi,
    quantile_cont(roi, 0.5) AS median_roi,
    quantile_cont(roi, 0.75) AS p75_roi,
    quantile_cont(roi, 0.9) AS p90_roi,
    max(roi) AS max_roi,
    avg(roi) AS avg_roi
FROM films_financial
GROUP BY budget_tier
