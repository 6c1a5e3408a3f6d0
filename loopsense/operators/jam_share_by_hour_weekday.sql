WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_examples, count(*) FILTER (WHERE label = 0) AS n_jam,
       count(*) FILTER (WHERE label = 0) / count(*) AS jam_share
FROM ex GROUP BY 1, 2
