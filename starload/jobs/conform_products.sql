-- uses: star
SELECT * EXCLUDE (price_value) FROM cp_all
