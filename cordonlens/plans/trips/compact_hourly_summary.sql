-- uses: build_hourly_summary, merge_late_trips
SELECT * EXCLUDE (late_trips, merge_action) FROM merge_late_trips
UNION ALL
SELECT * FROM build_hourly_summary ANTI JOIN merge_late_trips USING (trip_date, hour, company, pu_zone, trip_group)
