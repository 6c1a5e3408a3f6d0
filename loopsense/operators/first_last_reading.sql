SELECT sensor_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS n_days, count(*) AS n_rows
FROM sensor_readings
WHERE ts IS NOT NULL
GROUP BY sensor_id
