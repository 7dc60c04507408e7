SELECT *
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM tmdb_pages)
WHERE json_type(page) = 'OBJECT' AND json_type(page, '/results') = 'ARRAY'
