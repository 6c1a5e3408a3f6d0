WITH ex AS (
  SELECT r.*, l.max_velocity,
         CASE WHEN r.velocity < l.max_velocity * CAST(0.5 AS DOUBLE) AND r.velocity <> 0
                   AND NOT (CAST(r.velocity AS VARCHAR) = 'nan') AND NOT (CAST(l.max_velocity AS VARCHAR) = 'nan') THEN 0 ELSE 1 END AS label
  FROM sensor_readings r JOIN speed_limits l ON r.sensor_id = l.sensor_id
  WHERE r.ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'
    AND r.velocity IS NOT NULL AND l.max_velocity IS NOT NULL),
st AS (SELECT sensor_id, ts, min(label) AS state FROM ex GROUP BY sensor_id, ts),
seq AS (SELECT *, lag(state) OVER w AS prev_state, lag(ts) OVER w AS prev_ts
        FROM st WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
jam AS (SELECT *, CASE WHEN prev_state = 0 AND epoch_us(ts) - epoch_us(prev_ts) <= 300000000 THEN 0 ELSE 1 END AS starts
        FROM seq WHERE state = 0),
ids AS (SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM jam)
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_times
FROM ids GROUP BY sensor_id, episode
