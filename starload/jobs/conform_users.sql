-- uses: star
SELECT * FROM cu_all
