WITH t AS (
  SELECT sensor_id, ts, ts AT TIME ZONE 'Europe/Berlin' AS later_instant
  FROM sensor_readings
  WHERE ts IS NOT NULL)
SELECT sensor_id, ts,
       epoch_us(ts) // 1000 AS epoch_ms_utc,
       CASE WHEN timezone('Europe/Berlin', later_instant - INTERVAL 1 HOUR) = ts
            THEN epoch_us(later_instant - INTERVAL 1 HOUR) // 1000
            ELSE epoch_us(later_instant) // 1000 END AS epoch_ms_zone
FROM t
