-- uses: imdb_fuzzy_matches, rt_clean_movies, rt_clean_reviews
WITH sizes AS (
    SELECT
        (SELECT count(*) FROM imdb_title_basics) AS basics,
        (SELECT count(*) FROM horror_titles) AS titles,
        (SELECT count(*) FROM unrated_titles) AS unrated,
        (SELECT count(*) FROM imdb_fuzzy_matches) AS fuzzy,
        (SELECT count(*) FROM imdb_title_ratings) AS ratings,
        (SELECT count(*) FROM unclaimed_ratings) AS unclaimed,
        (SELECT count(*) FROM rt_movie_listings) AS listings,
        (SELECT count(*) FROM horror_listings) AS kept_listings,
        (SELECT count(*) FROM rt_clean_movies) AS movies,
        (SELECT count(*) FROM rt_critic_reviews) AS reviews,
        (SELECT count(*) FROM rt_clean_reviews) AS kept_reviews
)
SELECT stage, total, kept, total - kept AS dropped, 100 * kept / nullif(total, 0) AS kept_pct
FROM sizes, LATERAL (
    VALUES
        ('imdb_genre', basics, titles),
        ('imdb_exact', titles, titles - unrated),
        ('imdb_fuzzy', unrated, fuzzy),
        ('imdb_ratings', ratings, ratings - unclaimed),
        ('rt_genre', listings, kept_listings),
        ('rt_dedup', kept_listings, movies),
        ('rt_reviews', reviews, kept_reviews)
) AS stages(stage, total, kept)
