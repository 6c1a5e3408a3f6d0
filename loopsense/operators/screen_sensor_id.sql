SELECT sensor_id, count(*) AS n_readings, sensor_id BETWEEN 182 AND 1222 AS valid
FROM sensor_readings
GROUP BY sensor_id
