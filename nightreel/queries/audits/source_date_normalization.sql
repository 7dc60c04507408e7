SELECT source, date_text, records,
    CASE WHEN usual IS NOT NULL THEN 'default' WHEN further IS NOT NULL THEN 'further'
        ELSE 'unparsed' END AS date_form,
    coalesce(usual, further) AS parsed_at
FROM (
    SELECT source, date_text, count(*) AS records,
        if(regexp_matches(date_text, '\d{4}') AND NOT contains(date_text, '0000'),
            regexp_replace(date_text, '$padding', '', 'g'), NULL) AS bare,
        if(regexp_matches(bare, '^\d{4}/'), NULL, try_strptime(bare, $date_formats)) AS usual,
        try_strptime(bare, ['%d/%m/%Y', '%Y/%m/%d', '%d %B %Y', '%d %b %Y', '%B %Y', '%b %Y', '%Y'])
            AS further
    FROM (
        SELECT 'listings' AS source, release_date_theaters AS date_text FROM rt_movie_listings
        UNION ALL
        SELECT 'reviews', creation_date FROM rt_critic_reviews
    )
    WHERE date_text NOT IN ($null_tokens)
    GROUP BY source, date_text
)
