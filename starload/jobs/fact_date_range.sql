-- uses: star
SELECT min(date_sk) AS min_dt, max(date_sk) AS max_dt FROM facts
