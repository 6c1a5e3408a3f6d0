WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
st AS (SELECT sensor_id, ts, min(label) AS state FROM ex GROUP BY sensor_id, ts),
seq AS (SELECT sensor_id, lag(state) OVER (PARTITION BY sensor_id ORDER BY ts) AS from_label, state AS to_label FROM st)
SELECT sensor_id, CAST(from_label AS INTEGER) AS from_label, CAST(to_label AS INTEGER) AS to_label, count(*) AS n
FROM seq WHERE from_label IS NOT NULL
GROUP BY 1, 2, 3
