-- uses: distributed_films
SELECT
    decade,
    tier,
    $roi_measures,
    avg(revenue) AS avg_revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share_pct
FROM distributed_films
GROUP BY decade, tier
