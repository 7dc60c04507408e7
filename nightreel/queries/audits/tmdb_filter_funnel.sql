-- uses: films_financial
SELECT
    step_no,
    step,
    remaining,
    coalesce(lag(remaining) OVER (ORDER BY step_no), (SELECT count(*) FROM tmdb_films)) - remaining
        AS removed
FROM (
    SELECT 0 AS step_no, 'loaded' AS step, count(*) AS remaining FROM films_raw
    UNION ALL
    SELECT 1, 'status', count(*) FROM films_raw WHERE status = 'Released'
    UNION ALL
    SELECT 2, 'date', count(release_date) FROM films_raw WHERE status = 'Released'
    UNION ALL
    SELECT 3, 'title', count(release_date || title) FROM films_raw WHERE status = 'Released'
    UNION ALL
    SELECT 4, 'votes', count(*) FROM films_clean
    UNION ALL
    SELECT 5, 'budget', count(*) FROM films_clean WHERE budget > 10000
    UNION ALL
    SELECT 6, 'revenue', count(*) FROM films_financial
)
