-- uses: star
SELECT CAST(d AS DATE) AS date_, 'gap' AS kind
FROM (SELECT unnest(generate_series((SELECT min(date_) FROM calendar)::TIMESTAMP, (SELECT max(date_) FROM calendar)::TIMESTAMP, INTERVAL 1 DAY)) AS d)
WHERE CAST(d AS DATE) NOT IN (SELECT date_ FROM calendar)
UNION ALL
SELECT DISTINCT CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE), 'uncovered' FROM facts
WHERE date_sk IS NOT NULL AND date_sk NOT IN (SELECT date_sk FROM calendar)
