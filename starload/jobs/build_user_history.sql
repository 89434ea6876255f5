-- uses: star
, compared AS (
    SELECT *, row_number() OVER w AS n,
           lag({'a': name, 'b': email, 'c': address, 'd': city, 'e': state, 'f': zip, 'g': birth_date, 'h': created_at}) OVER w
           IS NOT DISTINCT FROM {'a': name, 'b': email, 'c': address, 'd': city, 'e': state, 'f': zip, 'g': birth_date, 'h': created_at} AS same
    FROM cu WINDOW w AS (PARTITION BY user_id ORDER BY idx)
)
SELECT user_sk, batch_id AS valid_from, lead(batch_id) OVER (PARTITION BY user_id ORDER BY idx) AS valid_to,
       user_id, name, email, address, city, state, zip, birth_date, created_at
FROM compared WHERE n = 1 OR NOT same
