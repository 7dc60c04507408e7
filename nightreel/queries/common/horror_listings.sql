-- uses: listings_text, genre_text_mapping
SELECT
    line_no,
    id AS rt_id,
    title,
    release_date_theaters AS release_date,
    coalesce(year(try_strptime(
        regexp_replace(release_date_theaters, '$padding', '', 'g'), $date_formats
    )), 0)::INT AS release_date_year,
    try_cast(regexp_extract(runtime_minutes, '$number', 1) AS DOUBLE) AS runtime,
    rating,
    rating_contents,
    original_language,
    genre_ids,
    try_cast(regexp_extract(audience_score, '$number', 1) AS DOUBLE) AS audience_score,
    try_cast(regexp_extract(tomato_meter, '$number', 1) AS DOUBLE) AS tomatometer,
    director,
    writer,
    distributor,
    try_cast(regexp_replace(box_office, '[^0-9.]', '', 'g') AS DOUBLE) AS revenue,
    sound_mix
FROM listings_text
JOIN genre_text_mapping ON source = 'rt' AND record_key = line_no::VARCHAR AND is_horror
