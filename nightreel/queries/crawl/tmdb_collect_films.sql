-- uses: appended_films
SELECT * REPLACE ($blank_text_as_null)
FROM (
    SELECT * EXCLUDE line_no, false AS is_new FROM tmdb_films
    UNION ALL
    SELECT *, true FROM appended_films
)
