WITH pos AS (
  SELECT sensor_id, latitude, longitude, count(*) AS n
  FROM sensor_readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY n DESC, latitude, longitude) AS rn
  FROM pos),
mode AS (SELECT sensor_id, latitude AS mode_lat, longitude AS mode_lon FROM ranked WHERE rn = 1),
drift AS (
  SELECT p.sensor_id, m.mode_lat, m.mode_lon, sum(p.n) AS n_located,
         coalesce(sum(p.n) FILTER (WHERE p.latitude <> m.mode_lat OR p.longitude <> m.mode_lon), 0) AS n_off,
         max(abs(p.latitude - m.mode_lat)) AS max_dlat, max(abs(p.longitude - m.mode_lon)) AS max_dlon
  FROM pos p JOIN mode m ON p.sensor_id = m.sensor_id
  GROUP BY 1, 2, 3)
SELECT d.sensor_id, d.mode_lat, d.mode_lon, CAST(d.n_located AS BIGINT) AS n_located,
       CAST(d.n_off AS BIGINT) AS n_off, d.max_dlat, d.max_dlon,
       CASE WHEN s.sensor_id IS NULL THEN NULL
            ELSE s.latitude = d.mode_lat AND s.longitude = d.mode_lon END AS registry_match
FROM drift d LEFT JOIN sensors s ON d.sensor_id = s.sensor_id
