-- uses: clean_reviews
SELECT * FROM clean_reviews WHERE COLUMNS(*) IS NOT NULL
