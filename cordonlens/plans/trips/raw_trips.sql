SELECT 'fhvhv' AS dataset, file_month, pickup_datetime AS pickup,
       if(hvfhs_license_num = 'HV0003', 'Uber', if(hvfhs_license_num = 'HV0005', 'Lyft', 'Other')) AS company,
       pulocationid AS pu_zone, dolocationid AS do_zone, trip_miles AS miles, trip_time AS trip_seconds,
       base_passenger_fare AS base_fare, driver_pay, tips, ifnull(cbd_congestion_fee, 0) AS cbd_fee,
       base_fare + tolls + bcf + sales_tax + congestion_surcharge + ifnull(airport_fee, 0) + cbd_fee AS rider_cost,
       if(request_datetime <= pickup AND gap < 3600, gap, NULL) AS wait_seconds
FROM (SELECT *, (floor(epoch(pickup_datetime)) - floor(epoch(request_datetime)))::BIGINT AS gap FROM rideshare_trips)
UNION ALL BY NAME
SELECT 'yellow' AS dataset, file_month, tpep_pickup_datetime AS pickup, 'Yellow' AS company,
       pulocationid AS pu_zone, dolocationid AS do_zone, trip_distance AS miles,
       (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(pickup)))::BIGINT AS trip_seconds,
       fare_amount AS base_fare, tip_amount AS tips, ifnull(cbd_congestion_fee, 0) AS cbd_fee,
       total_amount - tip_amount AS rider_cost
FROM taxi_trips
