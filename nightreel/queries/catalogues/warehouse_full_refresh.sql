-- uses: films_financial, film_genre_bridge, rt_clean_reviews
-- uses: films_combined_view, genre_reject_report, imdb_unmatched_log
-- uses: imdb_fuzzy_review_queue, rt_missing_year_log
SELECT 'films_raw' AS output_name, count(*) AS row_count FROM films_raw
UNION ALL SELECT 'films_clean', count(*) FROM films_clean
UNION ALL SELECT 'films_financial', count(*) FROM films_financial
UNION ALL SELECT 'film_genres', count(*) FROM film_genre_bridge
UNION ALL SELECT 'imdb_basics', count(*) FROM imdb_integrate_ratings
UNION ALL SELECT 'imdb_ratings', count(*) FROM imdb_integrate_ratings
UNION ALL SELECT 'rt_movies', count(*) FROM rt_clean_movies
UNION ALL SELECT 'rt_reviews', count(*) FROM rt_clean_reviews
UNION ALL SELECT 'films_combined', count(*) FROM films_combined_view
UNION ALL SELECT 'imdb_rejects', count(*) FROM genre_reject_report WHERE source = 'imdb'
UNION ALL SELECT 'rt_rejects', count(*) FROM genre_reject_report WHERE source = 'rt'
UNION ALL SELECT 'imdb_unmatched', count(*) FROM imdb_unmatched_log
UNION ALL SELECT 'fuzzy_review', count(*) FROM imdb_fuzzy_review_queue
UNION ALL SELECT 'rt_missing_year', count(*) FROM rt_missing_year_log
