-- uses: horror_titles, horror_listings
SELECT *, 'Genre Filter' AS error_type, 'Missing Horror Genre' AS details
FROM (
    SELECT 'imdb' AS source, tconst AS source_id, primary_title AS original_title
    FROM basics_text
    ANTI JOIN horror_titles ON tconst = imdb_id
    UNION ALL
    SELECT 'rt', id, title FROM listings_text ANTI JOIN horror_listings USING (line_no)
)
