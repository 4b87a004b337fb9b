-- uses: raw_trips, tolled_zones, boundary_zones
SELECT *, date_trunc('month', pickup)::DATE AS month, pickup::DATE AS trip_date, hour(pickup)::INTEGER AS hour,
       if(pu_zone IN (FROM boundary_zones) OR do_zone IN (FROM boundary_zones), 'boundary',
          if(pu_zone IN (FROM tolled_zones),
             if(do_zone IN (FROM tolled_zones), 'inside', 'exiting'),
             if(do_zone IN (FROM tolled_zones), 'entering', 'outside'))) AS trip_group
FROM raw_trips
WHERE miles > 0 AND miles < 100 AND trip_seconds > 0 AND trip_seconds < 14400 AND base_fare > 0
  AND miles / (trip_seconds / 3600) < 80 AND pu_zone < 264 AND do_zone < 264
