-- uses: imdb_fuzzy_matches
SELECT
    r.tconst AS rating_id,
    if(r.tconst IN (SELECT b.tconst FROM imdb_title_basics b), 'other_genre', 'unlisted') AS reason,
    (SELECT count(*) FROM imdb_fuzzy_matches m WHERE m.rating_id = r.tconst) AS fuzzy_matches
FROM unclaimed_ratings r
