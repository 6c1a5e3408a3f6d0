SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n_rows,
       avg(velocity) FILTER (WHERE NOT (CAST(velocity AS VARCHAR) = 'nan')) AS mean_velocity,
       min(velocity) FILTER (WHERE NOT (CAST(velocity AS VARCHAR) = 'nan')) AS min_velocity,
       max(velocity) FILTER (WHERE NOT (CAST(velocity AS VARCHAR) = 'nan')) AS max_velocity,
       CAST(sum(registration) AS BIGINT) AS sum_registration
FROM sensor_readings
WHERE ts IS NOT NULL
GROUP BY 1, 2
