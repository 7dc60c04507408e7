-- uses: films_clean, imdb_integrate_ratings, rt_clean_movies
SELECT
    id,
    f.title,
    f.release_date,
    release_year,
    release_month,
    f.original_language,
    production_countries,
    budget,
    f.revenue,
    roi,
    imdb_id,
    i.vote_average AS imdb_vote_average,
    i.vote_count AS imdb_vote_count,
    rt_id,
    tomatometer,
    audience_score,
    distributor,
    tomatometer - audience_score AS critic_audience_delta,
    coalesce(critic_audience_delta IS NOT NULL AND i.vote_count > 25, false) AS in_reception
FROM films_clean f
LEFT JOIN imdb_integrate_ratings i
    ON i.title = f.title AND i.release_date_year = nullif(release_year, 0)
LEFT JOIN rt_clean_movies m ON m.title = f.title AND m.release_date_year = nullif(release_year, 0)
