-- uses: focal_trips
SELECT trip_date,
       nullif(count(*) FILTER (trip_group = 'inside'), 0) AS inside_trips,
       nullif(count(*) FILTER (trip_group = 'entering'), 0) AS entering_trips,
       nullif(count(*) FILTER (trip_group = 'exiting'), 0) AS exiting_trips,
       nullif(count(*) FILTER (trip_group = 'outside'), 0) AS outside_trips,
       nullif(count(*) FILTER (is_uptown), 0) AS control_trips
FROM focal_trips
WHERE trip_group <> 'boundary'
GROUP BY trip_date
