WITH r AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM sensor_readings),
near AS (
  SELECT a.sensor_id, b.sensor_id AS neighbour
  FROM sensors a JOIN sensors b ON abs(a.latitude - b.latitude) <= 0.05 AND abs(a.longitude - b.longitude) <= 0.08
  UNION
  SELECT sensor_id, sensor_id FROM sensor_readings),
rainfall AS (
  SELECT t.id, c.rainfall AS value, c.sensor_id AS source
  FROM r t JOIN near n ON n.sensor_id = t.sensor_id
  JOIN r c ON c.sensor_id = n.neighbour AND c.ts BETWEEN t.ts - INTERVAL 60 MINUTE AND t.ts
  WHERE (t.rainfall IS NULL OR CAST(t.rainfall AS VARCHAR) = 'nan') AND c.rainfall IS NOT NULL AND CAST(c.rainfall AS VARCHAR) <> 'nan'
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY c.ts DESC, c.sensor_id, c.received_at DESC, c.rainfall) = 1),
temperature AS (
  SELECT t.id, c.temperature AS value, c.sensor_id AS source
  FROM r t JOIN near n ON n.sensor_id = t.sensor_id
  JOIN r c ON c.sensor_id = n.neighbour AND c.ts BETWEEN t.ts - INTERVAL 60 MINUTE AND t.ts
  WHERE (t.temperature IS NULL OR CAST(t.temperature AS VARCHAR) = 'nan') AND c.temperature IS NOT NULL AND CAST(c.temperature AS VARCHAR) <> 'nan'
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY c.ts DESC, c.sensor_id, c.received_at DESC, c.temperature) = 1)
SELECT r.sensor_id, r.ts, r.registration, r.velocity, coalesce(f.value, r.rainfall) AS rainfall, coalesce(g.value, r.temperature) AS temperature,
       r.latitude, r.longitude, r.completeness, r.received_at, f.source AS rainfall_from, g.source AS temperature_from
FROM r LEFT JOIN rainfall f ON f.id = r.id LEFT JOIN temperature g ON g.id = r.id
