-- uses: star
SELECT * FROM dim_users
