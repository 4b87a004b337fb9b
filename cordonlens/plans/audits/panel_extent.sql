-- uses: clean_trips
SELECT company, trip_group, min(trip_date) AS first_date, max(trip_date) AS last_date,
       count(DISTINCT trip_date) AS days, count(DISTINCT pu_zone) AS zones,
       count(DISTINCT (pu_zone, trip_date, hour)) AS zone_hours, count(*) AS trips
FROM clean_trips
GROUP BY company, trip_group
