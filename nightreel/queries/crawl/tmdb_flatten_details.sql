SELECT
    film_id,
    coalesce((detail ->> 'budget')::BIGINT, 0) AS budget,
    coalesce((detail ->> 'revenue')::BIGINT, 0) AS revenue,
    (detail ->> 'runtime')::DOUBLE AS runtime,
    coalesce(array_to_string(detail ->> '$.production_companies[*].name', '|'), '')
        AS production_companies,
    coalesce(array_to_string(detail ->> '$.production_countries[*].iso_3166_1', '|'), '')
        AS production_countries,
    coalesce(array_to_string(
        list_filter(detail ->> '$.spoken_languages[*].iso_639_1', lambda code: code <> ''), '|'
    ), '') AS spoken_languages,
    coalesce(detail ->> 'status', '') AS status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS detail FROM tmdb_details)
WHERE http_status = 200 AND json_type(detail) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetch_no) = 1
