WITH lim AS (
  SELECT sensor_id, max(max_velocity) FILTER (WHERE NOT (CAST(max_velocity AS VARCHAR) = 'nan')) AS limit_used
  FROM speed_limits GROUP BY sensor_id),
tagged AS (
  SELECT r.sensor_id, r.ts, r.velocity, l.limit_used,
         CASE WHEN (CAST(r.velocity AS VARCHAR) = 'nan') THEN 'nan'
              WHEN r.velocity < 0 THEN 'negative'
              WHEN r.velocity > l.limit_used * 2.0 THEN 'too_fast' END AS kind
  FROM sensor_readings r LEFT JOIN lim l ON r.sensor_id = l.sensor_id
  WHERE r.velocity IS NOT NULL)
SELECT * FROM tagged WHERE kind IS NOT NULL
