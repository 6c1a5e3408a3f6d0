WITH cnt AS (
  SELECT sensor_id, count(*) AS n_readings,
         count(*) FILTER (WHERE NOT coalesce(ts BETWEEN TIMESTAMP '2009-01-01 00:00:00'
                                              AND TIMESTAMP '2014-12-31 23:59:59', false)) AS n_outside
  FROM sensor_readings GROUP BY sensor_id)
SELECT c.sensor_id, c.n_readings, c.n_outside, c.sensor_id BETWEEN 182 AND 1222 AS id_valid,
       CASE WHEN s.sensor_id IS NULL THEN NULL
            ELSE coalesce(upper(s.sensor_type) IN ('PZS', 'ABA'), false) END AS type_valid,
       EXISTS (SELECT 1 FROM speed_limits l WHERE l.sensor_id = c.sensor_id AND l.max_velocity IS NOT NULL) AS has_limit
FROM cnt c LEFT JOIN sensors s ON c.sensor_id = s.sensor_id
