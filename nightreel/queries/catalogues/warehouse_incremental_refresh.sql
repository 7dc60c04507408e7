-- uses: films_raw, appended_films
WITH films AS (
    SELECT
        *,
        coalesce(budget > 10000 AND revenue > 10000, false) AS is_financial,
        revenue::HUGEINT - budget AS profit
    FROM (SELECT *, false AS is_new FROM films_raw UNION ALL SELECT *, true FROM appended_films)
    WHERE status = 'Released' AND release_date <> '' AND title <> '' AND vote_count >= 10
),
tags AS (
    SELECT id, count(*) AS tags
    FROM (SELECT id, unnest(string_split(genre_ids, '|')) AS token FROM films)
    JOIN genre_codes ON genre_code = regexp_replace(token, '$padding', '', 'g')
    WHERE genre_code <> '10770'
    GROUP BY id
)
SELECT
    id,
    title,
    release_date,
    is_new,
    if(is_financial, sign(profit) * ((20000 * abs(profit) + budget) // (2 * budget)) / 100, NULL) AS roi,
    if(is_financial, left(release_date, 3) || '0s', NULL) AS decade,
    CASE
        WHEN NOT is_financial THEN NULL
        WHEN budget < 1000000 THEN 'micro'
        WHEN budget < 10000000 THEN 'low'
        WHEN budget < 50000000 THEN 'mid'
        ELSE 'wide'
    END AS budget_tier,
    coalesce(tags, 0) AS genre_tags
FROM films
LEFT JOIN tags USING (id)
