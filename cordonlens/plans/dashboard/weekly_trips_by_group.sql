-- uses: focal_trips
SELECT week,
       if(trip_group = 'boundary', 'Boundary (60th St)', upper(trip_group[1]) || trip_group[2:] || ' the zone')
           AS trip_group,
       count(*) AS trips
FROM focal_trips
WHERE trip_date BETWEEN '2023-01-02' AND '2026-07-26'
GROUP BY week, focal_trips.trip_group
