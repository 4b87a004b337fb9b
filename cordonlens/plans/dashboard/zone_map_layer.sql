-- uses: zone_kpi_changes, tolled_zones
SELECT locationid, shape.zone_name, shape.borough, geometry, trips_2024, trips_pct, cost_pct, speed_pct, pay_hr_pct,
       wait_change_min, toll_exposure_pct, area, segment_id, coalesce(segment_name, 'Too few trips') AS segment_name,
       if(locationid IN (FROM tolled_zones), 'Toll zone', 'Outside') AS in_toll_zone
FROM zone_shapes shape
LEFT JOIN (FROM zone_kpi_changes JOIN zone_segments USING (locationid)) USING (locationid)
LEFT JOIN segment_names USING (segment_id)
