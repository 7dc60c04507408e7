-- uses: title_keys
SELECT source, record_key, coalesce(title_key, '') AS match_key, slug_key
FROM (
    SELECT 'tmdb' AS source, line_no::VARCHAR AS record_key, title, NULL AS slug_key FROM tmdb_films
    UNION ALL
    SELECT 'imdb', tconst, primary_title, NULL FROM basics_text
    UNION ALL
    SELECT
        'rt',
        line_no::VARCHAR,
        title,
        regexp_replace(translate(coalesce(id, ''), '-_', '  '), '$padding', '', 'g')
    FROM listings_text
)
LEFT JOIN title_keys USING (title)
