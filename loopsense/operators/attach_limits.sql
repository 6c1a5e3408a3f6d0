SELECT r.sensor_id, r.ts, r.registration, r.velocity, r.rainfall, r.temperature,
       r.latitude, r.longitude, r.completeness, r.received_at, l.max_velocity
FROM sensor_readings r
LEFT JOIN speed_limits l ON r.sensor_id = l.sensor_id
