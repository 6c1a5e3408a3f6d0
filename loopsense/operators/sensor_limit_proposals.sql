WITH RECURSIVE
edges AS (
  SELECT a.sensor_id AS src, b.sensor_id AS dst
  FROM sensors a JOIN sensors b
    ON a.sensor_id <> b.sensor_id
   AND abs(a.latitude - b.latitude) <= 0.002
   AND abs(a.longitude - b.longitude) <= 0.003),
reach(id, label) AS (
  SELECT sensor_id, sensor_id FROM sensors
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.id),
sites AS (SELECT id AS sensor_id, min(label) AS site_id FROM reach GROUP BY id),
usable AS (SELECT DISTINCT sensor_id, max_velocity AS v FROM speed_limits WHERE max_velocity > 0 AND isfinite(max_velocity)),
wanted AS (
  SELECT sensor_id FROM sensor_readings UNION SELECT sensor_id FROM sensors EXCEPT SELECT sensor_id FROM usable),
speeds AS (
  SELECT sensor_id, quantile_disc(velocity, 0.85) AS v85 FROM sensor_readings
  WHERE velocity > 0 AND isfinite(velocity) GROUP BY sensor_id),
nearby AS (
  SELECT w.sensor_id, list_sort(list(DISTINCT u.v)) AS site_limits
  FROM wanted w JOIN sites a ON a.sensor_id = w.sensor_id JOIN sites b ON b.site_id = a.site_id JOIN usable u ON u.sensor_id = b.sensor_id
  GROUP BY w.sensor_id),
found AS (
  SELECT w.sensor_id, s.v85, coalesce(n.site_limits, []) AS site_limits
  FROM wanted w LEFT JOIN speeds s ON s.sensor_id = w.sensor_id LEFT JOIN nearby n ON n.sensor_id = w.sensor_id)
SELECT f.sensor_id, f.v85, f.site_limits,
       CASE WHEN v85 IS NULL THEN f.site_limits[1]
            WHEN len(f.site_limits) > 0 THEN (SELECT v FROM (SELECT unnest(f.site_limits) AS v) ORDER BY abs(v - f.v85), v LIMIT 1)
            ELSE (SELECT v FROM usable ORDER BY abs(v - f.v85), v LIMIT 1) END AS proposed_limit
FROM found f
