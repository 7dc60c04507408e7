-- uses: ratings_text, horror_titles
SELECT * FROM horror_titles ANTI JOIN ratings_text ON tconst = imdb_id
