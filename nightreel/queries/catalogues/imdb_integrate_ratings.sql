-- uses: imdb_fuzzy_matches
SELECT
    t.imdb_id,
    t.title,
    release_date_year,
    genre_ids,
    runtime,
    try_cast(regexp_extract(average_rating, '$number', 1) AS DOUBLE) AS vote_average,
    coalesce(try_cast(trunc(try_cast(regexp_extract(num_votes, '$number', 1) AS DOUBLE)) AS BIGINT), 0)
        AS vote_count,
    if(rating_id IS NULL, 'exact', 'fuzzy') AS match_kind
FROM horror_titles t
LEFT JOIN imdb_fuzzy_matches USING (imdb_id)
JOIN ratings_text ON tconst = coalesce(rating_id, t.imdb_id)
