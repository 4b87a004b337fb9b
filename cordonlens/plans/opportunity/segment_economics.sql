-- uses: focal_trips
WITH levels AS (
    SELECT segment_id, len(list_filter([0, 6, 10, 16, 20], lambda start: start <= hour)) AS block,
           year(trip_date) AS year, count(*) AS trips, avg(wait_seconds) / 60 AS wait,
           (sum(base_fare) - sum(driver_pay)) / count(*) AS margin, 3600 * sum(driver_pay) / sum(trip_seconds) AS pay
    FROM focal_trips JOIN zone_segments ON pu_zone = locationid
    WHERE month(trip_date) > 1
    GROUP BY segment_id, block, year
)
SELECT segment_id, segment_name,
       ['1 Night (0-5)', '2 Morning (6-9)', '3 Midday (10-15)', '4 Evening (16-19)', '5 Late (20-23)'][block]
           AS time_block,
       new.trips AS trips_2025, 100 * new.trips / old.trips - 100 AS trips_change_pct, new.wait AS wait_2025_min,
       new.wait - old.wait AS wait_change_min, new.margin AS margin_per_trip, new.pay AS driver_pay_per_hr
FROM (FROM levels WHERE year = 2024) old
FULL JOIN (FROM levels WHERE year = 2025) new USING (segment_id, block)
LEFT JOIN segment_names USING (segment_id)
