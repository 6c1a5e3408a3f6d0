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
ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
states AS (
  SELECT s.site_id, time_bucket(INTERVAL 10 MINUTE, ex.ts) AS slot, min(label) = 0 AS jammed
  FROM ex JOIN sites s ON s.sensor_id = ex.sensor_id GROUP BY ALL),
pairs AS (
  SELECT DISTINCT x.site_id AS from_site, y.site_id AS to_site
  FROM sensors a JOIN sensors b ON abs(a.latitude - b.latitude) <= 0.01 AND abs(a.longitude - b.longitude) <= 0.015
  JOIN sites x ON x.sensor_id = a.sensor_id JOIN sites y ON y.sensor_id = b.sensor_id
  WHERE x.site_id <> y.site_id),
counts AS (
  SELECT p.from_site, p.to_site, CAST(d.minutes AS INTEGER) AS delay_minutes, count(*) AS n_known, count(*) FILTER (t.jammed) AS n_jammed
  FROM states f JOIN pairs p ON p.from_site = f.site_id CROSS JOIN (SELECT unnest(range(0, 61, 10)) AS minutes) d
  JOIN states t ON t.site_id = p.to_site AND t.slot = f.slot + to_minutes(d.minutes)
  WHERE f.jammed GROUP BY ALL)
SELECT *, n_jammed / n_known AS share,
       row_number() OVER (PARTITION BY from_site, to_site ORDER BY n_jammed / n_known DESC, delay_minutes) = 1 AS is_peak
FROM counts
