WITH c AS (SELECT sensor_id, count(*) AS est_rows FROM sensor_readings GROUP BY sensor_id),
t AS (SELECT sum(est_rows) AS total FROM c)
SELECT c.sensor_id, c.est_rows, c.est_rows / t.total AS share
FROM c, t
WHERE c.est_rows >= t.total * 0.01
