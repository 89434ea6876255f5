-- uses: star
SELECT l.batch_id, u.user_id, d.user_sk
FROM user_first u JOIN loadable l ON l.idx > u.first_idx
JOIN (SELECT DISTINCT user_id, user_sk FROM cu) d ON d.user_id = u.user_id
WHERE NOT EXISTS (SELECT 1 FROM cu WHERE cu.user_id = u.user_id AND cu.idx = l.idx)
