WITH versions AS (
  SELECT *, CAST(received_at AS DATE) AS first_day FROM (SELECT DISTINCT * FROM sensor_readings)
  WHERE ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
  QUALIFY received_at = max(received_at) OVER (PARTITION BY sensor_id, ts, CAST(received_at AS DATE))),
days AS (
  SELECT sensor_id, ts, first_day, lead(first_day) OVER (PARTITION BY sensor_id, ts ORDER BY first_day) AS next_day
  FROM (SELECT DISTINCT sensor_id, ts, first_day FROM versions)),
ex AS (
  SELECT r.*, d.next_day, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM versions r JOIN days d ON r.sensor_id = d.sensor_id AND r.ts = d.ts AND r.first_day = d.first_day
  JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
lines AS (
SELECT first_day, next_day, concat_ws(' ', CAST(label AS VARCHAR),
       '1:' || CAST(sensor_id AS VARCHAR),
       '2:' || CAST(epoch_us(ts) // 1000 AS VARCHAR),
       '3:' || CAST(year(ts) AS VARCHAR),
       '4:' || CAST(month(ts) AS VARCHAR),
       '5:' || CAST(day(ts) AS VARCHAR),
       '6:' || CAST(hour(ts) AS VARCHAR),
       '7:' || CAST(minute(ts) AS VARCHAR),
       '8:' || CAST(isodow(ts) AS VARCHAR),
       '9:' || CAST(CASE WHEN hour(ts) >= 18 THEN 3 WHEN hour(ts) >= 12 THEN 2 WHEN hour(ts) >= 6 THEN 1 ELSE 4 END AS VARCHAR),
       '10:' || CAST(registration AS VARCHAR),
       '11:' || CASE WHEN (CAST(velocity AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(velocity AS VARCHAR) END,
       '12:' || CASE WHEN (CAST(rainfall AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(rainfall AS VARCHAR) END,
       '13:' || CASE WHEN (CAST(temperature AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(temperature AS VARCHAR) END,
       '14:' || CASE WHEN (CAST(completeness AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(completeness AS VARCHAR) END,
       '15:' || CASE WHEN (CAST(latitude AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END,
       '16:' || CASE WHEN (CAST(longitude AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END) AS value
FROM ex),
changes AS (
  SELECT first_day AS day, value, 1 AS n FROM lines
  UNION ALL
  SELECT next_day, value, -1 FROM lines WHERE next_day IS NOT NULL)
SELECT day, value, CAST(sum(n) AS BIGINT) AS change FROM changes GROUP BY day, value HAVING sum(n) <> 0
