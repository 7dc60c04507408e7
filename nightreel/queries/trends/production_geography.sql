-- uses: films_clean
SELECT
    decade,
    country,
    count(*) AS films,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share_pct
FROM (
    SELECT decade, unnest(if(len(countries) > 0, countries, ['unknown'])) AS country
    FROM films_clean
    WHERE day IS NOT NULL
)
GROUP BY decade, country
