-- uses: star
SELECT batch_id, date_sk, count(*) AS fact_rows FROM facts GROUP BY batch_id, date_sk
