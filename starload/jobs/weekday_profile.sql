-- uses: star
SELECT c.day_of_week, c.day_name_of_week, count(*) AS orders, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
FROM facts f JOIN calendar c USING (date_sk) GROUP BY ALL
