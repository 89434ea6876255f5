-- uses: star
, cohort AS (SELECT u.user_id, l.batch_id AS cohort FROM user_first u JOIN loadable l ON l.idx = u.first_idx)
SELECT c.cohort, CAST(f.date_sk // 10000 AS INTEGER) AS year, CAST((f.date_sk // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       count(DISTINCT d.user_id) AS buyers,
       (SELECT count(*) FROM cohort c2 WHERE c2.cohort = c.cohort) AS cohort_size
FROM facts f JOIN dim_users d USING (user_sk) JOIN cohort c ON c.user_id = d.user_id
WHERE f.date_sk IS NOT NULL GROUP BY ALL
