-- uses: clean_rideshare_trips
WITH counts AS (
    SELECT trip_date, count(*) AS trips FROM clean_rideshare_trips GROUP BY trip_date
), days AS (
    SELECT unnest(generate_series(min(trip_date) - 3, max(trip_date) + 3, INTERVAL 1 DAY))::DATE AS d FROM counts
), holidays AS (
    SELECT d + CASE dayname(d) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END AS observed
    FROM days
    WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
       OR (strftime(d, '%m-%d') = '06-19' AND year(d) > 2020)
    UNION ALL
    SELECT d
    FROM days
    WHERE strftime(d, '%b %a ') || (day(d) + 6) // 7
          IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
       OR (strftime(d, '%b %a') = 'May Mon' AND month(d + 7) = 6)
)
SELECT d AS trip_date, coalesce(trips, 0) AS trips, (isodow(d) - 1)::INTEGER AS dow, month(d)::INTEGER AS month,
       dayofyear(d)::INTEGER AS doy, weekofyear(d)::INTEGER AS week,
       (d IN (FROM holidays))::INTEGER AS is_holiday,
       (EXISTS (FROM holidays WHERE abs(observed - d) <= 2))::INTEGER AS near_holiday,
       (strftime(d, '%m-%d') >= '12-20' OR strftime(d, '%m-%d') <= '01-03')::INTEGER AS holiday_season
FROM days LEFT JOIN counts ON counts.trip_date = d
WHERE d BETWEEN (SELECT min(trip_date) FROM counts) AND (SELECT max(trip_date) FROM counts)
