SELECT DISTINCT r.*
FROM sensor_readings r
JOIN (SELECT sensor_id, ts, max(received_at) AS latest
      FROM sensor_readings WHERE ts IS NOT NULL GROUP BY sensor_id, ts) m
  ON r.sensor_id = m.sensor_id AND r.ts = m.ts AND r.received_at = m.latest
