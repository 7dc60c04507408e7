-- uses: reviews_text, horror_listings, review_score_normalization
SELECT
    id AS rt_id,
    review_id,
    try_strptime(regexp_replace(creation_date, '$padding', '', 'g'), $date_formats) AS creation_date,
    critic_name,
    MAP {'true': true, 'false': false}[lower(regexp_replace(is_top_critic, '$padding', '', 'g'))]
        AS is_top_critic,
    original_score,
    normalized_score,
    review_state,
    publicatio_name AS publication_name,
    review_text,
    score_sentiment,
    review_url
FROM reviews_text
LEFT JOIN review_score_normalization USING (original_score)
WHERE id IN (SELECT rt_id FROM horror_listings)
