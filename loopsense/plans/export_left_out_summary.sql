WITH limits AS (SELECT sensor_id, bool_or(max_velocity IS NULL) AS null_limit FROM speed_limits GROUP BY sensor_id),
readings AS (
  SELECT r.sensor_id, r.velocity, l.null_limit
  FROM sensor_readings r LEFT JOIN limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59')
SELECT CASE WHEN null_limit IS NULL THEN 'no_limit_row'
            WHEN null_limit THEN 'null_limit'
            ELSE 'null_velocity' END AS reason,
       count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors
FROM readings
WHERE velocity IS NULL OR null_limit IS NULL OR null_limit
GROUP BY 1
