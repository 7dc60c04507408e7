-- uses: film_identity_clusters, imdb_integrate_ratings
WITH clusters AS (
    SELECT
        cluster_id,
        count(*) AS cluster_size,
        count(*) FILTER (record_id LIKE 'tmdb:%') > 1
            OR count(*) FILTER (record_id LIKE 'imdb:%') > 1 AS is_ambiguous
    FROM film_identity_clusters
    GROUP BY cluster_id
),
t AS (
    SELECT *, year(try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS year
    FROM films_raw
    JOIN film_identity_clusters ON record_id = 'tmdb:' || id
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY vote_count DESC NULLS LAST, id) = 1
),
i AS (
    SELECT cluster_id, titles.*, vote_average, vote_count
    FROM horror_titles titles
    LEFT JOIN imdb_integrate_ratings USING (imdb_id)
    JOIN film_identity_clusters ON record_id = 'imdb:' || titles.imdb_id
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id ORDER BY vote_count DESC NULLS LAST, titles.imdb_id
    ) = 1
),
r AS (
    FROM horror_listings
    JOIN film_identity_clusters ON record_id = 'rt:' || line_no
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY line_no) = 1
)
SELECT
    clusters.cluster_id,
    clusters.cluster_size,
    coalesce(t.title, i.title, r.title) AS title,
    coalesce(nullif(t.year, 0), nullif(i.release_date_year, 0), nullif(r.release_date_year, 0))::INT
        AS release_year,
    coalesce(nullif(t.runtime, 0), nullif(i.runtime, 0), nullif(r.runtime, 0)) AS runtime,
    t.id AS tmdb_id,
    nullif(t.budget, 0) AS budget,
    nullif(t.revenue, 0) AS revenue,
    imdb_id,
    i.vote_average AS imdb_vote_average,
    i.vote_count AS imdb_vote_count,
    rt_id,
    tomatometer,
    audience_score,
    director,
    distributor,
    is_ambiguous
FROM clusters
LEFT JOIN t USING (cluster_id)
LEFT JOIN i USING (cluster_id)
LEFT JOIN r USING (cluster_id)
