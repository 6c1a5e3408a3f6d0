WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
base AS (SELECT (count(*) FILTER (label = 0) + 1) / (count(*) + 2) AS b FROM ex),
cells AS (
  SELECT sensor_id, CAST(ts AS DATE) AS day, hour(ts) AS hour, count(*) AS n, count(*) FILTER (label = 0) AS j
  FROM ex GROUP BY ALL),
chances AS (
  SELECT c.day, c.n, c.j, (coalesce(sum(o.j), 0) + any_value(b)) / (coalesce(sum(o.n), 0) + 1) AS p
  FROM cells c CROSS JOIN base LEFT JOIN cells o
    ON o.sensor_id = c.sensor_id AND o.hour = c.hour AND isodow(o.day) = isodow(c.day) AND o.day <> c.day
  GROUP BY c.sensor_id, c.day, c.hour, c.n, c.j)
SELECT day, CAST(sum(n) AS BIGINT) AS n_examples, CAST(sum(j) AS BIGINT) AS n_jam, sum(n * p) AS expected_jam,
       (sum(j) - sum(n * p)) / sqrt(sum(n * p * (1 - p))) AS surprise
FROM chances GROUP BY day
