WITH long AS (
  UNPIVOT (SELECT CAST(registration AS DOUBLE) AS registration, velocity, rainfall, temperature,
                  latitude, longitude, completeness FROM sensor_readings)
  ON registration, velocity, rainfall, temperature, latitude, longitude, completeness
  INTO NAME column_name VALUE value)
SELECT c.column_name,
       (SELECT count(*) FROM sensor_readings) AS n_rows,
       (SELECT count(*) FROM sensor_readings) - count(l.value) AS n_null,
       count(*) FILTER (WHERE (CAST(l.value AS VARCHAR) = 'nan')) AS n_nan,
       count(*) FILTER (WHERE l.value = 0) AS n_zero,
       min(l.value) FILTER (WHERE NOT (CAST(l.value AS VARCHAR) = 'nan')) AS min_value,
       max(l.value) FILTER (WHERE NOT (CAST(l.value AS VARCHAR) = 'nan')) AS max_value,
       avg(l.value) FILTER (WHERE NOT (CAST(l.value AS VARCHAR) = 'nan')) AS mean_value,
       count(DISTINCT l.value) AS n_distinct
FROM (VALUES ('registration'), ('velocity'), ('rainfall'), ('temperature'), ('latitude'),
             ('longitude'), ('completeness')) c(column_name)
LEFT JOIN long l ON l.column_name = c.column_name
GROUP BY c.column_name
