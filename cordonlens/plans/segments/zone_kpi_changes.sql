-- uses: focal_trips, tolled_zones, boundary_zones
WITH levels AS (
    SELECT pu_zone AS locationid, year(trip_date) AS year, count(*) AS trips, sum(rider_cost) / count(*) AS cost,
           sum(miles) / sum(trip_seconds) AS speed, sum(driver_pay) / sum(trip_seconds) AS pay,
           avg(wait_seconds) / 60 AS wait, 100 * count(*) FILTER (cbd_fee > 0) / count(*) AS exposure
    FROM focal_trips
    WHERE month(trip_date) > 1
    GROUP BY pu_zone, year
)
SELECT locationid, old.trips AS trips_2024,
       100 * new.trips / old.trips - 100 AS trips_pct,
       100 * new.cost / nullif(old.cost, 0) - 100 AS cost_pct,
       100 * new.speed / old.speed - 100 AS speed_pct,
       100 * new.pay / nullif(old.pay, 0) - 100 AS pay_hr_pct,
       new.wait - old.wait AS wait_change_min,
       new.exposure AS toll_exposure_pct, borough, zone_name,
       CASE WHEN locationid IN (FROM tolled_zones) THEN 'Toll zone'
            WHEN locationid IN (FROM boundary_zones) THEN 'Boundary' ELSE borough END AS area
FROM (FROM levels WHERE year = 2024) old
JOIN (FROM levels WHERE year = 2025) new USING (locationid)
LEFT JOIN zone_lookup USING (locationid)
WHERE old.trips >= 10 AND cost_pct + pay_hr_pct + wait_change_min IS NOT NULL
