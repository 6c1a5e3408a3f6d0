WITH t AS (SELECT DISTINCT sensor_id, ts FROM sensor_readings WHERE ts IS NOT NULL),
s AS (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM s
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
