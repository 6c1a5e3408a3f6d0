WITH pairs AS (
  SELECT r.velocity, l.max_velocity
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
ratios AS (SELECT CAST(k AS DOUBLE) / 10 AS ratio FROM range(1, 11) t(k))
SELECT q.ratio, count(*) AS n_examples,
       count(*) FILTER (WHERE p.velocity < p.max_velocity * q.ratio AND p.velocity <> 0
                        AND NOT (CAST(p.velocity AS VARCHAR) = 'nan') AND NOT (CAST(p.max_velocity AS VARCHAR) = 'nan')) AS n_jam,
       count(*) FILTER (WHERE p.velocity < p.max_velocity * q.ratio AND p.velocity <> 0
                        AND NOT (CAST(p.velocity AS VARCHAR) = 'nan') AND NOT (CAST(p.max_velocity AS VARCHAR) = 'nan')) / count(*) AS jam_share
FROM ratios q, pairs p
GROUP BY q.ratio
