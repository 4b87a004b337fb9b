-- uses: clean_trips
WITH months AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month
), expected AS (
    SELECT unnest(['fhvhv', 'yellow']) AS dataset, month FROM months
)
SELECT dataset, month, count(trip_date) > 0 AS present, count(trip_date) AS trips,
       count(DISTINCT trip_date)::INTEGER AS days_with_trips,
       (day(last_day(month)) - days_with_trips)::INTEGER AS days_missing
FROM expected LEFT JOIN clean_trips USING (dataset, month)
GROUP BY dataset, month
