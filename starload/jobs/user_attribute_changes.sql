-- uses: star
, stored AS (
    SELECT cu.*,
           (SELECT row(p.name, p.email, p.address, p.city, p.state, p.zip, p.birth_date, p.created_at)
            FROM cu p WHERE p.user_id = cu.user_id AND p.idx < cu.idx ORDER BY p.idx DESC LIMIT 1) AS prev
    FROM cu
),
changes AS (
    SELECT batch_id, 'name' AS attribute FROM stored WHERE prev IS NOT NULL AND prev[1] IS DISTINCT FROM name
    UNION ALL SELECT batch_id, 'email' FROM stored WHERE prev IS NOT NULL AND prev[2] IS DISTINCT FROM email
    UNION ALL SELECT batch_id, 'address' FROM stored WHERE prev IS NOT NULL AND prev[3] IS DISTINCT FROM address
    UNION ALL SELECT batch_id, 'city' FROM stored WHERE prev IS NOT NULL AND prev[4] IS DISTINCT FROM city
    UNION ALL SELECT batch_id, 'state' FROM stored WHERE prev IS NOT NULL AND prev[5] IS DISTINCT FROM state
    UNION ALL SELECT batch_id, 'zip' FROM stored WHERE prev IS NOT NULL AND prev[6] IS DISTINCT FROM zip
    UNION ALL SELECT batch_id, 'birth_date' FROM stored WHERE prev IS NOT NULL AND prev[7] IS DISTINCT FROM birth_date
    UNION ALL SELECT batch_id, 'created_at' FROM stored WHERE prev IS NOT NULL AND prev[8] IS DISTINCT FROM created_at
)
SELECT batch_id, attribute, count(*) AS changed_users FROM changes GROUP BY batch_id, attribute
