WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
daily AS (SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE label = 0) AS j
          FROM ex GROUP BY 1, 2)
SELECT a.sensor_id, a.day, CAST(sum(b.n) AS BIGINT) AS n_7d, CAST(sum(b.j) AS BIGINT) AS n_jam_7d,
       sum(b.j) / sum(b.n) AS share_7d
FROM daily a JOIN daily b ON a.sensor_id = b.sensor_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.sensor_id, a.day
