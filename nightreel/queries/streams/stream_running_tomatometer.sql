-- uses: rt_clean_reviews
SELECT
    rt_id,
    count(*) AS reviews,
    count(*) FILTER (review_state = 'fresh') AS fresh,
    100 * fresh / reviews AS fresh_pct
FROM (
    SELECT DISTINCT rt_id, review_id, review_state FROM rt_clean_reviews WHERE review_id IS NOT NULL
    UNION ALL
    SELECT rt_id, review_id, review_state FROM rt_clean_reviews WHERE review_id IS NULL
)
WHERE review_state IN ('fresh', 'rotten')
GROUP BY rt_id
