-- uses: star
SELECT * EXCLUDE (is_current) FROM dim_products WHERE is_current = 1
