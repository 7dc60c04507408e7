-- uses: tmdb_load_catalogue
SELECT * EXCLUDE (is_clean, is_financial) FROM tmdb_load_catalogue WHERE is_financial
