WITH vol AS (
  SELECT sensor_id, CAST(coalesce(sum(registration), 0) AS BIGINT) AS vehicles
  FROM sensor_readings
  WHERE ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
  GROUP BY sensor_id)
SELECT CAST(row_number() OVER (ORDER BY vehicles DESC, sensor_id) AS INTEGER) AS rank, sensor_id, vehicles
FROM vol
ORDER BY rank
LIMIT 10
