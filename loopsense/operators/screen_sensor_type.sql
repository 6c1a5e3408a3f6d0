SELECT sensor_id, sensor_type, coalesce(upper(sensor_type) IN ('PZS', 'ABA'), false) AS valid
FROM sensors
