-- uses: focal_trips
SELECT trip_date, if(is_treated, trip_group, 'control') AS grp, count(*) AS trips,
       sum(rider_cost) / count(*) AS avg_cost, avg(base_fare) AS avg_base_fare,
       3600 * sum(miles) / sum(trip_seconds) AS mph, 3600 * sum(driver_pay) / sum(trip_seconds) AS pay_hr
FROM focal_trips
WHERE is_treated OR is_uptown
GROUP BY trip_date, grp
