-- uses: star
SELECT batch_id,
       CASE WHEN quantity IS NULL THEN 'unknown' WHEN quantity <= 0 THEN 'other' WHEN quantity = 1 THEN '1'
            WHEN quantity <= 3 THEN '2-3' WHEN quantity <= 7 THEN '4-7' WHEN quantity <= 15 THEN '8-15' ELSE '16 and more' END AS band,
       count(*) AS lines
FROM facts GROUP BY ALL
