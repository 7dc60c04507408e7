-- uses: films_financial, film_genre_bridge, rt_clean_reviews, rt_clean_movies, films_combined_view
WITH keys (output_name, column_name, value) AS (
    SELECT 'films_clean', 'id', id::VARCHAR FROM films_clean
    UNION ALL SELECT 'films_combined', 'id', id::VARCHAR FROM films_combined_view
    UNION ALL SELECT 'imdb_ratings', 'imdb_id', imdb_id FROM imdb_integrate_ratings
    UNION ALL SELECT 'rt_movies', 'rt_id', rt_id FROM rt_clean_movies
    UNION ALL SELECT 'rt_reviews', 'review_id', review_id FROM rt_clean_reviews
),
repeats AS (SELECT *, count(value) OVER (PARTITION BY output_name, value) AS copies FROM keys)
SELECT
    output_name,
    column_name,
    'unique' AS rule,
    count(copies) AS row_count,
    count(*) FILTER (copies > 1) AS failed_rows
FROM (
    VALUES ('films_clean', 'id'), ('films_combined', 'id'), ('imdb_ratings', 'imdb_id'),
        ('rt_movies', 'rt_id'), ('rt_reviews', 'review_id')
) AS checked (output_name, column_name)
LEFT JOIN repeats USING (output_name, column_name)
GROUP BY ALL
UNION ALL SELECT 'imdb_ratings', 'vote_average', 'filled', count(*), count(*) - count(vote_average)
FROM imdb_integrate_ratings
UNION ALL SELECT 'rt_movies', 'rt_id', 'filled', count(*), count(*) - count(rt_id)
FROM rt_clean_movies
UNION ALL SELECT 'rt_reviews', 'is_top_critic', 'filled', count(*), count(*) - count(is_top_critic)
FROM rt_clean_reviews
UNION ALL SELECT 'rt_reviews', 'normalized_score', 'filled', count(*),
    count(original_score) FILTER (normalized_score IS NULL)
FROM rt_clean_reviews
UNION ALL SELECT 'films_clean', 'vote_average', 'range', count(*),
    count(*) FILTER (vote_average NOT BETWEEN 0 AND 10)
FROM films_clean
UNION ALL SELECT 'imdb_ratings', 'vote_average', 'range', count(*),
    count(*) FILTER (vote_average NOT BETWEEN 0 AND 10)
FROM imdb_integrate_ratings
UNION ALL SELECT 'rt_movies', 'tomatometer', 'range', count(*),
    count(*) FILTER (tomatometer NOT BETWEEN 0 AND 100)
FROM rt_clean_movies
UNION ALL SELECT 'rt_movies', 'audience_score', 'range', count(*),
    count(*) FILTER (audience_score NOT BETWEEN 0 AND 100)
FROM rt_clean_movies
UNION ALL SELECT 'rt_reviews', 'normalized_score', 'range', count(*),
    count(*) FILTER (normalized_score NOT BETWEEN 0 AND 100)
FROM rt_clean_reviews
UNION ALL SELECT 'film_genres', 'film_id', 'joinable', count(*),
    count(*) FILTER (film_id NOT IN (SELECT id FROM films_clean))
FROM film_genre_bridge
UNION ALL SELECT 'films_financial', 'id', 'joinable', count(*),
    count(*) FILTER (id NOT IN (SELECT id FROM films_clean))
FROM films_financial
UNION ALL SELECT 'rt_reviews', 'rt_id', 'joinable', count(*),
    count(*) FILTER (rt_id NOT IN (SELECT rt_id FROM films_combined_view WHERE rt_id IS NOT NULL))
FROM rt_clean_reviews
