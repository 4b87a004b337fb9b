-- uses: clean_trips
SELECT month, company, count(*) AS trips, count(*) - count(rider_cost) AS no_cost,
       count(*) - count(driver_pay) AS no_pay, count(*) - count(wait_seconds) AS no_wait,
       sum(rider_cost) / count(*) AS avg_cost, avg(rider_cost) AS avg_known_cost
FROM clean_trips
GROUP BY month, company
