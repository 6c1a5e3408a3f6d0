SELECT sensor_id, ts, received_at,
       coalesce(ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59', false) AS in_coverage
FROM sensor_readings
