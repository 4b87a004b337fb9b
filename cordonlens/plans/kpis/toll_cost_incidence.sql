-- uses: clean_trips
WITH means AS (
    SELECT company, trip_group, year(trip_date) AS year, count(*) AS trips, avg(rider_cost) AS cost,
           avg(cbd_fee) AS toll, avg(base_fare) AS fare, avg(driver_pay) AS pay
    FROM clean_trips
    WHERE company IN ('Uber', 'Lyft') AND rider_cost + driver_pay IS NOT NULL AND month(trip_date) BETWEEN 2 AND 7
    GROUP BY company, trip_group, year
)
SELECT company, trip_group, old.trips AS trips_before, new.trips AS trips_after, new.cost - old.cost AS cost_change,
       new.toll - old.toll AS toll_change, cost_change - toll_change - (new.fare - old.fare) AS other_fees_change,
       new.pay - old.pay AS pay_change, new.fare - old.fare - pay_change AS margin_change
FROM (FROM means WHERE year = 2024) old JOIN (FROM means WHERE year = 2025) new USING (company, trip_group)
