-- uses: horror_listings
SELECT *
FROM horror_listings
WHERE line_no IN (SELECT min(line_no) FROM horror_listings GROUP BY title, release_date_year)
