-- uses: films_clean
SELECT id AS film_id, try_cast(genre_code AS INT) AS genre_id, genre_name
FROM (SELECT id, unnest(string_split(genre_ids, '|')) AS token FROM films_clean)
JOIN genre_codes ON genre_code = regexp_replace(token, '$padding', '', 'g')
WHERE genre_code <> '10770'
