-- uses: daily_kpi_panel, holiday_calendar
SELECT trip_date, own.grp, own.trips, control.trips AS control_trips,
       (list_position(['inside', 'entering', 'exiting'], own.grp) - 1)::INTEGER AS grp_code,
       dow, month, doy, week, is_holiday, near_holiday, holiday_season,
       (trip_date - DATE '2023-01-01')::INTEGER AS t, ln(control.trips) AS log_control, ln(own.trips) AS y
FROM (FROM daily_kpi_panel WHERE grp <> 'control') own
LEFT JOIN (FROM daily_kpi_panel WHERE grp = 'control') control USING (trip_date)
JOIN holiday_calendar USING (trip_date)
