WITH typed AS (
  SELECT sensor_id,
         nullif(upper(regexp_replace(sensor_type, '^\s+|\s+$', '', 'g')), '') AS type_norm,
         coalesce(upper(sensor_type) IN ('PZS', 'ABA'), false) AS valid
  FROM sensors),
cnt AS (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id)
SELECT t.type_norm, count(*) AS n_sensors, count(*) FILTER (WHERE t.valid) AS n_valid,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_readings
FROM typed t LEFT JOIN cnt c ON t.sensor_id = c.sensor_id
GROUP BY t.type_norm
