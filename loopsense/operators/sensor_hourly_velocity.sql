SELECT sensor_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, avg(velocity) AS mean_velocity
FROM sensor_readings
WHERE ts IS NOT NULL AND velocity > 0 AND NOT (CAST(velocity AS VARCHAR) = 'nan')
GROUP BY 1, 2
