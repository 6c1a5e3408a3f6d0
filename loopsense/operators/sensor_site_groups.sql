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
sites AS (SELECT id AS sensor_id, min(label) AS site_id FROM reach GROUP BY id)
SELECT s.sensor_id, s.site_id, count(*) OVER (PARTITION BY s.site_id) AS site_size
FROM sites s
