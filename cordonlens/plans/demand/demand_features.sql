-- uses: focal_trips, holiday_calendar, zone_dimension
WITH lengths AS (
    SELECT pu_zone AS locationid, avg(miles) AS avg_trip_miles
    FROM focal_trips
    WHERE year(trip_date) = 2024 AND month(trip_date) > 1
    GROUP BY pu_zone
), hours AS (
    SELECT pu_zone AS locationid, trip_date, hour AS hour_of_day, count(*) AS trips
    FROM focal_trips
    WHERE year(trip_date) = 2025 AND month(trip_date) > 1
    GROUP BY pu_zone, trip_date, hour
)
SELECT locationid, trip_date, hour_of_day, hours.trips,
       ln(hours.trips / avg(hours.trips) OVER (PARTITION BY locationid)) AS y,
       dow AS weekday, (dow > 4)::INTEGER AS is_weekend, month, is_holiday,
       (locationid IN (FROM tolled_zones))::INTEGER AS toll_zone,
       (locationid IN (SELECT locationid FROM zone_sets WHERE set_name = 'airport'))::INTEGER AS airport,
       coalesce(area_code, if(locationid IN (FROM tolled_zones), 0, if(locationid IN (FROM boundary_zones), 1, 8)))
           AS borough,
       segment_id AS cluster, avg_trip_miles
FROM hours
JOIN lengths USING (locationid)
JOIN zone_segments USING (locationid)
JOIN holiday_calendar USING (trip_date)
LEFT JOIN zone_dimension USING (locationid)
