WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
times AS (SELECT sensor_id, ts, min(label) AS label FROM ex GROUP BY ALL),
outlook AS (
  SELECT sensor_id, ts, min(label) OVER (PARTITION BY sensor_id ORDER BY ts
         RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 60 MINUTE FOLLOWING) AS label
  FROM times)
SELECT concat_ws(' ', CAST(o.label AS VARCHAR),
       '1:' || CAST(ex.sensor_id AS VARCHAR),
       '2:' || CAST(epoch_us(ex.ts) // 1000 AS VARCHAR),
       '3:' || CAST(year(ex.ts) AS VARCHAR),
       '4:' || CAST(month(ex.ts) AS VARCHAR),
       '5:' || CAST(day(ex.ts) AS VARCHAR),
       '6:' || CAST(hour(ex.ts) AS VARCHAR),
       '7:' || CAST(minute(ex.ts) AS VARCHAR),
       '8:' || CAST(isodow(ex.ts) AS VARCHAR),
       '9:' || CAST(CASE WHEN hour(ex.ts) >= 18 THEN 3 WHEN hour(ex.ts) >= 12 THEN 2 WHEN hour(ex.ts) >= 6 THEN 1 ELSE 4 END AS VARCHAR),
       '10:' || CAST(registration AS VARCHAR),
       '11:' || CASE WHEN (CAST(velocity AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(velocity AS VARCHAR) END,
       '12:' || CASE WHEN (CAST(rainfall AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(rainfall AS VARCHAR) END,
       '13:' || CASE WHEN (CAST(temperature AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(temperature AS VARCHAR) END,
       '14:' || CASE WHEN (CAST(completeness AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(completeness AS VARCHAR) END,
       '15:' || CASE WHEN (CAST(latitude AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END,
       '16:' || CASE WHEN (CAST(longitude AS VARCHAR) = 'nan') THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END) AS value
FROM ex JOIN outlook o ON ex.sensor_id = o.sensor_id AND ex.ts = o.ts
WHERE o.label IS NOT NULL
