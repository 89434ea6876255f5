-- uses: star
SELECT batch_id, reason, count(*) AS orders FROM classified WHERE reason IS NOT NULL GROUP BY batch_id, reason
