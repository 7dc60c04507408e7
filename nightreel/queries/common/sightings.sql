-- uses: usable_pages
SELECT film.*, sweep, sweep_year, fetch_no, fetched_at, place
FROM (
    SELECT *, unnest(results) AS film, generate_subscripts(results, 1) AS place
    FROM (
        SELECT
            * EXCLUDE (body, page),
            from_json(page -> 'results', '[{
                "id": "BIGINT", "title": "VARCHAR", "release_date": "VARCHAR", "popularity": "DOUBLE",
                "vote_average": "DOUBLE", "vote_count": "BIGINT", "original_language": "VARCHAR",
                "overview": "VARCHAR", "genre_ids": ["INTEGER"]
            }]') AS results
        FROM usable_pages
    )
)
WHERE film.id IS NOT NULL
