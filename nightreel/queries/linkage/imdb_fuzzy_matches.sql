-- uses: nearest_ratings
SELECT * FROM nearest_ratings WHERE score >= 80
