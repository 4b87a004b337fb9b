-- uses: clean_trips, zone_dimension
SELECT *, date_trunc('week', trip_date)::DATE AS week,
       trip_group NOT IN ('outside', 'boundary') AS is_treated,
       trip_group = 'outside' AND pu_zone IN (SELECT locationid FROM zone_dimension WHERE is_control) AS is_uptown
FROM clean_trips
WHERE company = 'Uber'
