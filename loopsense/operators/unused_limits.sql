SELECT sensor_id, count(*) AS n_limit_rows
FROM speed_limits
WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_readings)
GROUP BY sensor_id
