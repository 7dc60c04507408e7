-- uses: films_clean
SELECT
    *,
    CASE
        WHEN budget < 1000000 THEN 'micro'
        WHEN budget < 10000000 THEN 'low'
        WHEN budget < 50000000 THEN 'mid'
        ELSE 'wide'
    END AS budget_tier
FROM films_clean
WHERE budget > 10000 AND revenue > 10000
