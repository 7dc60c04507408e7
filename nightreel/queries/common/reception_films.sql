-- uses: reception_rows
SELECT DISTINCT * EXCLUDE (imdb_id, imdb_vote_average, imdb_vote_count) FROM reception_rows
