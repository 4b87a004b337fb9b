-- uses: focal_trips
SELECT pu_zone AS locationid, if(year(trip_date) = 2024, 'before', 'after') AS period, count(*) AS trips,
       sum(rider_cost) / count(*) AS avg_cost, avg(base_fare) AS avg_base_fare, avg(miles) AS avg_miles,
       3600 * sum(miles) / sum(trip_seconds) AS mph, 3600 * sum(driver_pay) / sum(trip_seconds) AS pay_hr,
       avg(wait_seconds) / 60 AS wait_min, avg(base_fare) - sum(driver_pay) / count(*) AS margin_per_trip,
       sum(cbd_fee) AS toll_revenue, count(*) FILTER (cbd_fee > 0) AS tolled_trips
FROM focal_trips
WHERE year(trip_date) IN (2024, 2025) AND month(trip_date) > 1
GROUP BY pu_zone, period
