SELECT date_trunc('hour', ts) AS hour_start, CAST(coalesce(sum(registration), 0) AS BIGINT) AS vehicles,
       count(DISTINCT sensor_id) AS n_sensors, count(*) AS n_rows
FROM sensor_readings
WHERE ts IS NOT NULL
GROUP BY 1
