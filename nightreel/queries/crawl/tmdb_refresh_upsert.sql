-- uses: films_raw, appended_films
WITH refreshed AS (
    SELECT
        r.* REPLACE (
            coalesce(f.popularity, r.popularity) AS popularity,
            coalesce(f.vote_average, r.vote_average) AS vote_average,
            coalesce(f.vote_count, r.vote_count) AS vote_count,
            if(film_id IS NULL, r.budget, d.budget) AS budget,
            if(film_id IS NULL, r.revenue, d.revenue) AS revenue,
            if(film_id IS NULL, r.runtime, d.runtime) AS runtime,
            if(film_id IS NULL, r.production_companies, d.production_companies) AS production_companies,
            if(film_id IS NULL, r.production_countries, d.production_countries) AS production_countries,
            if(film_id IS NULL, r.spoken_languages, d.spoken_languages) AS spoken_languages,
            if(film_id IS NULL, r.status, d.status) AS status
        )
    FROM films_raw r
    LEFT JOIN tmdb_discovered_films f ON f.id = r.id
    LEFT JOIN tmdb_flatten_details d ON film_id = if(r.status IS NULL, r.id, NULL)
),
afterwards AS (
    SELECT * REPLACE (
        coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue, $blank_text_as_null
    )
    FROM (FROM refreshed UNION ALL FROM appended_films)
)
SELECT
    *,
    CASE
        WHEN id NOT IN (SELECT id FROM films_raw) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM afterwards EXCEPT FROM films_raw)) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM afterwards
