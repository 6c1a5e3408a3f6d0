WITH inr AS (
  SELECT sensor_id, count(*) AS n_readings FROM sensor_readings
  WHERE ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
  GROUP BY sensor_id),
lim AS (
  SELECT sensor_id, count(*) AS n_rows, count(max_velocity) AS n_nonnull
  FROM speed_limits GROUP BY sensor_id)
SELECT i.sensor_id, CASE WHEN l.sensor_id IS NULL THEN 'no_row' ELSE 'null_limit' END AS reason,
       i.n_readings
FROM inr i LEFT JOIN lim l ON i.sensor_id = l.sensor_id
WHERE coalesce(l.n_nonnull, 0) = 0
