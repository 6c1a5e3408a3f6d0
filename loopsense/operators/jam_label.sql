SELECT r.sensor_id, r.ts, r.velocity, l.max_velocity,
       CAST(CASE WHEN r.velocity IS NULL OR l.max_velocity IS NULL THEN NULL
                 WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                      AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0
                 ELSE 1 END AS INTEGER) AS label
FROM sensor_readings r
LEFT JOIN speed_limits l ON r.sensor_id = l.sensor_id
