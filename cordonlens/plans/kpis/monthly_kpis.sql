-- uses: clean_trips
SELECT month, company, trip_group, count(*) AS trips, sum(rider_cost) / count(*) AS avg_cost,
       3600 * sum(miles) / sum(trip_seconds) AS mph, 3600 * sum(driver_pay) / sum(trip_seconds) AS driver_pay_hr,
       avg(wait_seconds) / 60 AS wait_min
FROM clean_trips
GROUP BY month, company, trip_group
