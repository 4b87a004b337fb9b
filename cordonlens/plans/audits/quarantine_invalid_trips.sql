-- uses: raw_trips
SELECT dataset, file_month, pickup, pu_zone, do_zone, miles, trip_seconds, base_fare,
       CASE WHEN date_trunc('month', pickup) IS DISTINCT FROM date_trunc('month', file_month) THEN 'month'
            WHEN miles IS NULL OR miles <= 0 OR miles >= 100 THEN 'distance'
            WHEN trip_seconds IS NULL OR trip_seconds <= 0 OR trip_seconds >= 14400 THEN 'duration'
            WHEN base_fare IS NULL OR base_fare <= 0 THEN 'fare'
            WHEN miles / (trip_seconds / 3600) >= 80 THEN 'speed'
            WHEN coalesce(pu_zone, 264) >= 264 OR coalesce(do_zone, 264) >= 264 THEN 'zone' END AS reason
FROM raw_trips
WHERE reason IS NOT NULL
