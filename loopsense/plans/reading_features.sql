WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL)
SELECT CAST(label AS INTEGER) AS label, sensor_id, epoch_us(ts) // 1000 AS timestamp,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(isodow(ts) AS INTEGER) AS weekday, CAST(CASE WHEN hour(ts) >= 18 THEN 3 WHEN hour(ts) >= 12 THEN 2 WHEN hour(ts) >= 6 THEN 1 ELSE 4 END AS INTEGER) AS period,
       registration, velocity, rainfall, temperature, completeness, latitude, longitude
FROM ex
