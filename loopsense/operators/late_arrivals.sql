SELECT sensor_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM sensor_readings
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) > 0
