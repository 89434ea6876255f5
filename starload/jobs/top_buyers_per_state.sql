-- uses: star
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY units DESC, user_id) AS INTEGER) AS buyer_rank, user_id, units
FROM (SELECT u.state, u.user_id, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units
      FROM facts f JOIN dim_users u USING (user_sk) GROUP BY u.state, u.user_id)
QUALIFY buyer_rank <= 3
