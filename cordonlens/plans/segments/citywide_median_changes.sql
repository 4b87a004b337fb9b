-- uses: zone_kpi_changes
SELECT count(*) AS zones, median(trips_pct) AS trips_pct, median(cost_pct) AS cost_pct, median(speed_pct) AS speed_pct,
       median(pay_hr_pct) AS pay_hr_pct, median(wait_change_min) AS wait_change_min
FROM zone_kpi_changes
