SELECT DISTINCT r.sensor_id, l.max_velocity
FROM sensor_readings r
LEFT JOIN speed_limits l ON r.sensor_id = l.sensor_id
