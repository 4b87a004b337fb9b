-- uses: clean_trips
SELECT trip_date, hour, company, pu_zone, do_zone, trip_group, miles, trip_seconds, rider_cost, base_fare, driver_pay,
       tips, cbd_fee, wait_seconds
FROM clean_trips
WHERE dataset = 'fhvhv'
