-- uses: first_listings
SELECT * EXCLUDE line_no FROM first_listings
