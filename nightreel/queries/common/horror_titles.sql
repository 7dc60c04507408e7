-- uses: basics_text, genre_text_mapping
SELECT
    tconst AS imdb_id,
    primary_title AS title,
    original_title,
    coalesce(try_cast(trunc(try_cast(regexp_extract(start_year, '$number', 1) AS DOUBLE)) AS INT), 0)
        AS release_date_year,
    genre_ids,
    try_cast(regexp_extract(runtime_minutes, '$number', 1) AS DOUBLE) AS runtime
FROM basics_text
JOIN genre_text_mapping ON source = 'imdb' AND record_key = tconst AND is_horror
