-- uses: star
SELECT date_sk, count(DISTINCT user_sk) AS buyers FROM facts WHERE date_sk IS NOT NULL GROUP BY date_sk
