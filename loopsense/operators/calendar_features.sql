SELECT sensor_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(isodow(ts) AS INTEGER) AS weekday,
       CAST(CASE WHEN hour(ts) >= 18 THEN 3 WHEN hour(ts) >= 12 THEN 2 WHEN hour(ts) >= 6 THEN 1 ELSE 4 END AS INTEGER) AS period
FROM sensor_readings
WHERE ts IS NOT NULL
