SELECT
    count(*) AS films,
    coalesce(min(release_date) FILTER (release_date <> ''), 'N/A') AS min_date,
    coalesce(max(release_date) FILTER (release_date <> ''), 'N/A') AS max_date,
    count(nullif(budget, 0)) AS with_budget,
    count(nullif(revenue, 0)) AS with_revenue
FROM tmdb_films
