-- uses: zone_kpi_changes
SELECT segment_id, segment_name, count(*) AS zones, sum(trips_2024) / 1000000 AS trips_2024_m,
       median(trips_pct) AS trips_pct, median(cost_pct) AS cost_pct, median(speed_pct) AS speed_pct,
       median(pay_hr_pct) AS pay_hr_pct, median(wait_change_min) AS wait_change_min,
       median(toll_exposure_pct) AS toll_exposure_pct
FROM zone_kpi_changes JOIN zone_segments USING (locationid) LEFT JOIN segment_names USING (segment_id)
GROUP BY segment_id, segment_name
