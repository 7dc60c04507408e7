-- uses: films_combined_view
SELECT * FROM films_combined_view WHERE in_reception
