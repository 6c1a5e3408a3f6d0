SELECT DISTINCT sensor_id, ts, registration, velocity, rainfall, temperature, latitude, longitude,
       completeness, received_at
FROM sensor_readings
