-- uses: films_clean, first_listings, title_match_keys
WITH films AS (
    SELECT id, title, release_year, title_key FROM films_clean LEFT JOIN title_keys USING (title)
),
links AS (
    SELECT
        id,
        rt_id,
        m.title AS rt_title,
        release_date_year AS rt_year,
        CASE
            WHEN m.title = f.title AND release_date_year = release_year THEN 1
            WHEN match_key = title_key AND release_date_year = release_year THEN 2
            WHEN slug_key = title_key AND release_date_year = release_year THEN 3
            WHEN match_key = title_key THEN 4
        END AS rule
    FROM first_listings m
    JOIN title_match_keys ON source = 'rt' AND record_key = line_no::VARCHAR
    JOIN films f ON release_year BETWEEN release_date_year - 1 AND release_date_year + 1
    WHERE rule IS NOT NULL AND release_year <> 0 AND release_date_year <> 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rule, line_no) = 1
)
SELECT
    id,
    title,
    release_year,
    coalesce(['exact', 'title_key', 'slug_key', 'near_year'][rule], 'none') AS match_kind,
    rt_id,
    rt_title,
    rt_year
FROM films
LEFT JOIN links USING (id)
