SELECT * EXCLUDE line_no REPLACE (
    coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue, $blank_text_as_null
)
FROM tmdb_films
WHERE line_no IN (SELECT min(line_no) FROM tmdb_films GROUP BY id)
