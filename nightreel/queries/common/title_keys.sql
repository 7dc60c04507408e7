-- uses: basics_text, listings_text
SELECT
    title,
    array_to_string(if(len(words) > 1 AND words[1] IN ('the', 'a'), words[2:], words), ' ') AS title_key
FROM (
    SELECT
        title,
        regexp_extract_all(
            regexp_replace(regexp_replace(lower(title), '$space', ' ', 'g'), '[^a-z0-9 -]', '', 'g'),
            '[^ ]+'
        ) AS words
    FROM (
        SELECT title FROM tmdb_films
        UNION SELECT primary_title FROM basics_text
        UNION SELECT original_title FROM basics_text
        UNION SELECT title FROM listings_text
    )
)
WHERE len(words) > 0
