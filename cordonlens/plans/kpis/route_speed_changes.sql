-- uses: clean_trips
WITH speeds AS (
    SELECT pu_zone, do_zone, trip_group, year(trip_date) AS year, count(*) AS trips,
           3600 * sum(miles) / sum(trip_seconds) AS mph
    FROM clean_trips
    WHERE month(trip_date) > 1
    GROUP BY pu_zone, do_zone, trip_group, year
)
SELECT pu_zone, do_zone, trip_group, old.trips AS trips_before, new.trips AS trips_after, old.mph AS mph_before,
       new.mph AS mph_after, 100 * new.mph / old.mph - 100 AS speed_pct
FROM (FROM speeds WHERE year = 2024) old JOIN (FROM speeds WHERE year = 2025) new USING (pu_zone, do_zone, trip_group)
