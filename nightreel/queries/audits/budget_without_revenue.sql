-- uses: films_clean
SELECT id, title, release_date, budget FROM films_clean WHERE budget > 0 AND revenue = 0
