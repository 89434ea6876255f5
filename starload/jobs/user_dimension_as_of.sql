-- uses: star
SELECT user_sk, user_id, name, email, address, city, state, zip, birth_date, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY idx DESC) AS rn FROM cu WHERE batch_id <= '2024-10-01')
WHERE rn = 1
