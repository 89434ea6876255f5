-- uses: star
SELECT * FROM dim_products
