-- uses: films_financial
SELECT
    r.*,
    c.id IS NOT NULL AS is_clean,
    f.id IS NOT NULL AS is_financial,
    f.roi,
    f.decade,
    f.budget_tier
FROM films_raw r
LEFT JOIN films_clean c ON c.id = r.id
LEFT JOIN films_financial f ON f.id = r.id
