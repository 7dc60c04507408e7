-- uses: distributed_films
SELECT
    era,
    tier,
    $roi_measures,
    avg(revenue) AS avg_revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY era) AS share_pct
FROM (
    SELECT
        *,
        CASE
            WHEN release_year = 0 THEN 'undated'
            WHEN release_year < 2007 THEN 'before_streaming'
            ELSE 'streaming'
        END AS era
    FROM distributed_films
)
GROUP BY era, tier
