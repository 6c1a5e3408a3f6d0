WITH c AS (
  SELECT ['sensor_id', 'timestamp', 'year', 'month', 'day', 'hour', 'minute', 'weekday', 'period',
          'registration', 'velocity', 'rainfall', 'temperature', 'completeness', 'latitude', 'longitude'] AS catalog),
r AS (
  SELECT request_id, start_time, end_time,
         regexp_replace(jam_value, '^\s+|\s+$', '', 'g') AS rt,
         CASE WHEN feature_list = '' THEN ['']
              WHEN regexp_replace(feature_list, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(feature_list, ';+$', ''), ';') END AS names
  FROM export_requests),
checks AS (
  SELECT r.*, c.catalog,
         coalesce(regexp_full_match(rt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  AND TRY_CAST(rt AS DOUBLE) > 0 AND TRY_CAST(rt AS DOUBLE) <= 1, false) AS ratio_ok,
         len(list_filter(names, lambda n: NOT list_contains(c.catalog, n))) = 0 AS names_ok,
         start_time IS NULL OR end_time IS NULL OR (
           coalesce(regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND TRY_CAST(replace(start_time, 'T', ' ') AS TIMESTAMP)
                        BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59', false)
           AND coalesce(regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                    AND TRY_CAST(replace(end_time, 'T', ' ') AS TIMESTAMP)
                        BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59', false)) AS range_ok
  FROM r, c)
SELECT request_id,
       ratio_ok AND names_ok AND range_ok AS valid,
       CASE WHEN NOT ratio_ok THEN 'bad_ratio' WHEN NOT names_ok THEN 'bad_feature'
            WHEN NOT range_ok THEN 'bad_range' END AS reason,
       CASE WHEN ratio_ok THEN TRY_CAST(rt AS DOUBLE) END AS ratio,
       CASE WHEN names_ok THEN list_filter(catalog, lambda f: list_contains(names, f)) ELSE []::VARCHAR[] END AS features
FROM checks
