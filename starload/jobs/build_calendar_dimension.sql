-- uses: star
SELECT * FROM calendar
