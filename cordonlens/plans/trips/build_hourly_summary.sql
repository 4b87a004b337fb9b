-- uses: clean_trips
SELECT dataset, month, trip_date, hour, company, pu_zone, trip_group,
       count(*) AS trips, sum(miles) AS sum_miles, sum(trip_seconds)::BIGINT AS sum_trip_seconds,
       sum(rider_cost) AS sum_rider_cost, sum(base_fare) AS sum_base_fare, sum(driver_pay) AS sum_driver_pay,
       sum(tips) AS sum_tips, sum(cbd_fee) AS sum_cbd_fee, count(*) FILTER (cbd_fee > 0) AS tolled_trips,
       sum(wait_seconds)::DOUBLE AS sum_wait_seconds, if(dataset = 'fhvhv', count(wait_seconds), NULL) AS wait_trips
FROM clean_trips
GROUP BY dataset, month, trip_date, hour, company, pu_zone, trip_group
