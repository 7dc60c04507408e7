-- uses: rt_clean_reviews
SELECT
    review_text,
    count(*) AS reviews,
    count(DISTINCT critic_name) AS critics,
    count(DISTINCT rt_id) AS movies,
    min(creation_date) AS first_date
FROM rt_clean_reviews
WHERE NOT regexp_full_match(review_text, '$space*')
GROUP BY review_text
HAVING critics > 1
