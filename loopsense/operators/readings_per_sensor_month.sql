SELECT sensor_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS n_rows, count(DISTINCT ts) AS n_distinct_ts,
       avg(completeness) AS mean_completeness,
       count(*) FILTER (WHERE velocity IS NULL) AS n_null_velocity
FROM sensor_readings
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
