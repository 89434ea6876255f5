-- uses: star
SELECT state, city, count(*) AS users, count(*) FILTER (WHERE user_sk IN (SELECT user_sk FROM facts)) AS buyers
FROM dim_users GROUP BY state, city
