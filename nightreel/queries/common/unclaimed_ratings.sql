-- uses: ratings_text, horror_titles
SELECT * FROM ratings_text ANTI JOIN horror_titles ON tconst = imdb_id
