-- uses: basics_text, listings_text
SELECT source, record_key, place, token, genre_code, genre_name
FROM (
    SELECT
        source,
        record_key,
        generate_subscripts(string_split(coalesce(genres, ''), ','), 1) AS place,
        lower(trim(
            regexp_replace(unnest(string_split(coalesce(genres, ''), ',')), '$padding', '', 'g'), '"'
        )) AS token
    FROM (
        SELECT 'imdb' AS source, tconst AS record_key, genres FROM basics_text
        UNION ALL
        SELECT 'rt', line_no::VARCHAR, genre FROM listings_text
    )
)
LEFT JOIN genre_codes ON token = lower(source_label)
