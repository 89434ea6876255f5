SELECT etl_name, max(loaded_until) AS loaded_until
FROM (SELECT etl_name, loaded_until FROM load_marks UNION ALL SELECT 'sales', '2025-01-01')
GROUP BY etl_name
