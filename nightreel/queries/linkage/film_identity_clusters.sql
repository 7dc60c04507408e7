-- uses: films_raw, horror_titles, horror_listings, title_match_keys
WITH RECURSIVE records AS (
    SELECT
        'tmdb:' || id AS record_id,
        year(try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS year,
        [title_key] AS names
    FROM films_raw
    LEFT JOIN title_keys USING (title)
    UNION ALL
    SELECT 'imdb:' || imdb_id, release_date_year, [k.title_key, o.title_key]
    FROM horror_titles t
    LEFT JOIN title_keys k ON k.title = t.title
    LEFT JOIN title_keys o ON o.title = original_title
    UNION ALL
    SELECT 'rt:' || line_no, release_date_year, [match_key, slug_key]
    FROM horror_listings
    JOIN title_match_keys ON source = 'rt' AND record_key = line_no::VARCHAR
),
mentions AS (SELECT record_id, year, unnest(names) AS name FROM records WHERE year <> 0),
links AS (
    SELECT DISTINCT a.record_id AS here, b.record_id AS there
    FROM mentions a
    JOIN mentions b ON a.name = b.name AND a.name <> '' AND abs(a.year - b.year) <= 1
),
reached AS (
    SELECT record_id, record_id AS member FROM records
    UNION
    SELECT record_id, there FROM reached JOIN links ON here = member
)
SELECT
    record_id,
    min(member) AS cluster_id,
    count(*) AS cluster_size,
    count(DISTINCT split_part(member, ':', 1))::INT AS sources
FROM reached
GROUP BY record_id
