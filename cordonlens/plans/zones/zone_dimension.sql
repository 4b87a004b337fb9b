-- uses: tolled_zones, boundary_zones
SELECT *, borough IS NOT DISTINCT FROM 'Manhattan' AND NOT (is_tolled OR is_boundary OR is_island) AS is_control,
       if(is_tolled, 'Toll zone', if(is_boundary, 'Boundary', borough)) AS area,
       coalesce(list_position(
           ['Toll zone', 'Boundary', 'Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR'], area
       ) - 1, 8)::INTEGER AS area_code
FROM (
    SELECT locationid, borough, zone_name,
           locationid IN (FROM tolled_zones) AS is_tolled,
           locationid IN (FROM boundary_zones) AS is_boundary,
           locationid IN (SELECT locationid FROM zone_sets WHERE set_name = 'island') AS is_island,
           locationid IN (SELECT locationid FROM zone_sets WHERE set_name = 'airport') AS is_airport
    FROM zone_lookup
)
