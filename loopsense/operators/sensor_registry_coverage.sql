WITH ids AS (
  SELECT sensor_id FROM sensor_readings UNION SELECT sensor_id FROM sensors
  UNION SELECT sensor_id FROM speed_limits)
SELECT i.sensor_id,
       (SELECT count(*) FROM sensor_readings r WHERE r.sensor_id = i.sensor_id) AS n_readings,
       EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = i.sensor_id) AS in_registry,
       (SELECT count(*) FROM speed_limits l WHERE l.sensor_id = i.sensor_id) AS n_limit_rows
FROM ids i
