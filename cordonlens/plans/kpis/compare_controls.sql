-- uses: focal_trips
WITH counts AS (
    SELECT week, control, nullif(count(*) FILTER (is_treated), 0) AS zone_trips,
           nullif(count(*) FILTER (if(control = 'uptown', is_uptown, trip_group = 'outside')), 0) AS control_trips
    FROM (SELECT *, unnest(['all_outside', 'uptown']) AS control FROM focal_trips)
    WHERE trip_date BETWEEN '2023-01-09' AND '2026-07-26'
    GROUP BY week, control
), indexed AS (
    SELECT *, 100 * zone_trips / control_trips
              / avg(zone_trips / control_trips) FILTER (year(week) = 2024) OVER (PARTITION BY control) AS ratio_index
    FROM counts
)
SELECT *, (lag(ratio_index, 2) OVER weeks + lag(ratio_index) OVER weeks + ratio_index
           + lead(ratio_index) OVER weeks) / 4 AS smoothed_index
FROM indexed
WINDOW weeks AS (PARTITION BY control ORDER BY week)
