-- uses: distinct_genres
WITH RECURSIVE tags AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY genre_name) / (SELECT count(*) FROM films_clean) AS fraction
    FROM distinct_genres
    WHERE genre_name <> 'Horror'
),
mixes AS (
    SELECT id, [genre_name] AS names, fraction AS expected FROM tags
    UNION ALL
    SELECT id, list_append(names, genre_name), expected * fraction
    FROM mixes
    JOIN tags USING (id)
    WHERE genre_name > names[-1]
)
SELECT *, support_pct / 100 / (SELECT max(expected) FROM mixes WHERE array_to_string(names, '|') = genres) AS lift
FROM (
    SELECT
        array_to_string(names, '|') AS genres,
        len(names)::INT AS genre_count,
        count(*) AS films,
        100 * count(*) / (SELECT count(*) FROM films_clean) AS support_pct
    FROM mixes
    WHERE len(names) > 1
    GROUP BY names
    HAVING 500 * count(*) >= (SELECT count(*) FROM films_clean)
)
