-- uses: focal_trips
WITH counts AS (
    SELECT week, trip_group, count(*) AS trips
    FROM focal_trips
    WHERE trip_date BETWEEN '2023-01-09' AND '2026-07-26' AND trip_group <> 'boundary'
    GROUP BY week, trip_group
), grid AS (
    SELECT DISTINCT week, unnest(['inside', 'entering', 'exiting', 'outside']) AS trip_group FROM counts
), indexed AS (
    SELECT week, trip_group, trips,
           100 * trips / avg(trips) FILTER (year(week) = 2024) OVER (PARTITION BY trip_group) AS trips_index
    FROM grid LEFT JOIN counts USING (week, trip_group)
), ratios AS (
    SELECT own.*, 100 * own.trips_index / outside.trips_index AS ratio_to_outside
    FROM indexed own
    LEFT JOIN indexed outside
        ON outside.week = own.week AND outside.trip_group = 'outside' AND own.trip_group <> 'outside'
)
SELECT *, (lag(ratio_to_outside, 2) OVER weeks + lag(ratio_to_outside) OVER weeks + ratio_to_outside
           + lead(ratio_to_outside) OVER weeks) / 4 AS smoothed_ratio
FROM ratios
WINDOW weeks AS (PARTITION BY trip_group ORDER BY week)
