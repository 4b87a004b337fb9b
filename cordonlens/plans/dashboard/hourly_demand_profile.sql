-- uses: focal_trips, tolled_zones
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY area, day_type) AS share_of_day_pct
FROM (
    SELECT hour, if(locationid IS NULL, 'Rest of city', 'Toll zone') AS area,
           if(isodow(trip_date) <= 5, 'Weekday', 'Weekend') AS day_type, count(*) AS trips
    FROM focal_trips LEFT JOIN tolled_zones ON pu_zone = locationid
    WHERE year(trip_date) = 2025 AND month(trip_date) > 1
    GROUP BY hour, area, day_type
)
