WITH features AS (
WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL)
SELECT CAST(label AS INTEGER) AS label, sensor_id, epoch_us(ts) // 1000 AS timestamp,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(isodow(ts) AS INTEGER) AS weekday, CAST(CASE WHEN hour(ts) >= 18 THEN 3 WHEN hour(ts) >= 12 THEN 2 WHEN hour(ts) >= 6 THEN 1 ELSE 4 END AS INTEGER) AS period,
       registration, velocity, rainfall, temperature, completeness, latitude, longitude
FROM ex),
base AS (SELECT (count(*) FILTER (label = 0) + 1) / (count(*) + 2) AS b FROM features WHERE year <= 2013),
listed AS (
  SELECT 'sensor_id' AS feature, CAST(sensor_id AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'timestamp' AS feature, CAST(timestamp AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'year' AS feature, CAST(year AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'month' AS feature, CAST(month AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'day' AS feature, CAST(day AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'hour' AS feature, CAST(hour AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'minute' AS feature, CAST(minute AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'weekday' AS feature, CAST(weekday AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'period' AS feature, CAST(period AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'registration' AS feature, CAST(registration AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'velocity' AS feature, CAST(velocity AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'rainfall' AS feature, CAST(rainfall AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'temperature' AS feature, CAST(temperature AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'completeness' AS feature, CAST(completeness AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'latitude' AS feature, CAST(latitude AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features
  UNION ALL
  SELECT 'longitude' AS feature, CAST(longitude AS DOUBLE) AS value, year <= 2013 AS learned, label FROM features),
counts AS (
  SELECT feature, value, count(*) FILTER (learned) AS n, count(*) FILTER (learned AND label = 0) AS j,
         count(*) FILTER (NOT learned AND label = 0) AS test_jam, count(*) FILTER (NOT learned AND label = 1) AS test_clear
  FROM listed GROUP BY feature, value)
SELECT feature, CAST(sum(CASE WHEN n = 0 THEN test_jam + test_clear ELSE 0 END) AS BIGINT) AS n_unseen,
       sum(-test_jam * log2((j + b) / (n + 1)) - test_clear * log2(1 - (j + b) / (n + 1))) / sum(test_jam + test_clear) AS loss_bits,
       sum(-test_jam * log2(b) - test_clear * log2(1 - b)) / sum(test_jam + test_clear) AS base_bits
FROM counts, base GROUP BY feature
