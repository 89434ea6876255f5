-- uses: star
, stored AS (
    SELECT cu.batch_id, cu.idx, cu.user_id,
           (SELECT row(p.name, p.email, p.address, p.city, p.state, p.zip, p.birth_date, p.created_at)
            FROM cu p WHERE p.user_id = cu.user_id AND p.idx < cu.idx ORDER BY p.idx DESC LIMIT 1) AS prev_row,
           row(cu.name, cu.email, cu.address, cu.city, cu.state, cu.zip, cu.birth_date, cu.created_at) AS cur_row
    FROM cu
)
SELECT l.batch_id,
       (SELECT count(*) FROM stored s WHERE s.idx = l.idx AND s.prev_row IS NULL) AS new_users,
       (SELECT count(*) FROM stored s WHERE s.idx = l.idx AND s.prev_row IS NOT NULL AND s.prev_row IS DISTINCT FROM s.cur_row) AS changed_users,
       (SELECT count(*) FROM stored s WHERE s.idx = l.idx AND s.prev_row IS NOT NULL AND s.prev_row IS NOT DISTINCT FROM s.cur_row) AS unchanged_users,
       (SELECT count(*) FROM user_first u WHERE u.first_idx < l.idx
          AND NOT EXISTS (SELECT 1 FROM cu WHERE cu.user_id = u.user_id AND cu.idx = l.idx)) AS absent_users
FROM loadable l
