SELECT sensor_id,
       CAST(CASE WHEN hour(ts) >= 18 THEN 3 WHEN hour(ts) >= 12 THEN 2 WHEN hour(ts) >= 6 THEN 1 ELSE 4 END AS INTEGER) AS period,
       count(*) AS n, quantile_disc(velocity, 0.5) AS median_velocity
FROM sensor_readings
WHERE ts IS NOT NULL AND velocity IS NOT NULL AND NOT (CAST(velocity AS VARCHAR) = 'nan')
GROUP BY 1, 2
