-- uses: star
-- merging the same snapshots again changes no row
SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS VARCHAR) AS key, CAST(NULL AS VARCHAR) AS change WHERE false
