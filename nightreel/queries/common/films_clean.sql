-- uses: films_raw
SELECT
    *,
    coalesce(year(day), 0)::INT AS release_year,
    month(day)::INT AS release_month,
    left(release_date, 3) || '0s' AS decade,
    sign(profit) * sign(budget)
        * ((20000 * abs(profit) + abs(budget::HUGEINT)) // nullif(2 * abs(budget::HUGEINT), 0))
        / 100 AS roi,
    list_filter(
        list_distinct(list_transform(
            string_split(coalesce(production_countries, ''), '|'),
            lambda code: regexp_replace(code, '$padding', '', 'g')
        )),
        lambda code: code <> ''
    ) AS countries
FROM (
    SELECT
        *,
        revenue::HUGEINT - budget AS profit,
        CASE
            WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE)
        END AS day
    FROM films_raw
    WHERE status = 'Released' AND release_date IS NOT NULL AND title IS NOT NULL AND vote_count >= 10
)
