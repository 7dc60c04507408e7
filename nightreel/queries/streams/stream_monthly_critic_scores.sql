-- uses: rt_clean_reviews
SELECT
    strftime(creation_date, '%Y-%m') AS review_month,
    is_top_critic,
    count(*) AS reviews,
    count(normalized_score) AS scored,
    avg(normalized_score) AS avg_score
FROM rt_clean_reviews
GROUP BY review_month, is_top_critic
