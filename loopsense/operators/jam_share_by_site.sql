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
groups AS (SELECT sensor_id, site_id, count(*) OVER (PARTITION BY site_id) AS site_size FROM sites),
ex AS (
  SELECT r.sensor_id,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND CAST(r.velocity AS VARCHAR) <> 'nan' AND CAST(l.max_velocity AS VARCHAR) <> 'nan'
              THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL)
SELECT g.site_id, g.site_size, count(DISTINCT ex.sensor_id) AS n_sensors, count(*) AS n_examples,
       count(*) FILTER (WHERE ex.label = 0) AS n_jam,
       count(*) FILTER (WHERE ex.label = 0) / count(*) AS jam_share
FROM ex JOIN groups g ON ex.sensor_id = g.sensor_id
GROUP BY g.site_id, g.site_size
