-- uses: rt_clean_reviews
SELECT * FROM rt_clean_reviews
