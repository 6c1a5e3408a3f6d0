SELECT *
FROM sensor_readings
WHERE ts >= TIMESTAMP '2012-03-01 00:00:00' AND ts <= TIMESTAMP '2012-03-31 23:59:59'
