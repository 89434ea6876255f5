-- uses: star
SELECT * EXCLUDE (file_path) FROM co_all
