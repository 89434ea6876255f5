-- uses: star
SELECT user_id, email, created_at FROM dim_users WHERE user_sk NOT IN (SELECT user_sk FROM facts)
