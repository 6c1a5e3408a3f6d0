SELECT sensor_id, ts, registration, velocity, rainfall, temperature, latitude, longitude,
       completeness, received_at, count(*) AS copies
FROM sensor_readings
GROUP BY ALL
HAVING count(*) > 1
