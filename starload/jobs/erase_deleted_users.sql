-- uses: star
, present AS (SELECT user_id FROM cu WHERE idx = (SELECT max(idx) FROM loadable))
SELECT u.user_sk, u.user_id, CASE WHEN here THEN name END AS name, CASE WHEN here THEN email END AS email,
       CASE WHEN here THEN address END AS address, CASE WHEN here THEN city END AS city, CASE WHEN here THEN state END AS state,
       CASE WHEN here THEN zip END AS zip, CASE WHEN here THEN birth_date END AS birth_date, CASE WHEN here THEN created_at END AS created_at
FROM (SELECT *, user_id IN (SELECT user_id FROM present) AS here FROM dim_users) u
