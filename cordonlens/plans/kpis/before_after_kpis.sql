-- uses: clean_trips
WITH levels AS (
    SELECT company, trip_group, year(trip_date) AS year, count(*) AS trips, sum(rider_cost) / count(*) AS cost,
           sum(miles) / sum(trip_seconds) AS speed, sum(driver_pay) / sum(trip_seconds) AS pay,
           avg(wait_seconds) / 60 AS wait
    FROM clean_trips
    WHERE company <> 'Other' AND year(trip_date) IN (2024, 2025) AND month(trip_date) BETWEEN 2 AND 7
    GROUP BY company, trip_group, year
)
SELECT company, trip_group,
       100 * trips / lag(trips) OVER years - 100 AS trips_pct,
       100 * cost / nullif(lag(cost) OVER years, 0) - 100 AS cost_pct,
       100 * speed / lag(speed) OVER years - 100 AS speed_pct,
       100 * pay / nullif(lag(pay) OVER years, 0) - 100 AS pay_hr_pct,
       wait - lag(wait) OVER years AS wait_change_min
FROM levels
WINDOW years AS (PARTITION BY company, trip_group ORDER BY year)
QUALIFY trips_pct IS NOT NULL
