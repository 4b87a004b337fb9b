-- uses: clean_trips, zone_dimension
-- Every daily regression's rows, less their date's means. Term 0 is the outcome, 1 to 21 are the treated groups'
-- weekdays, 22 to 24 their trends, and those above 100 the effects.
WITH trips AS (
    SELECT *, coalesce(list_position(['inside', 'entering', 'exiting'], trip_group), 0) AS g,
           trip_group <> 'outside' OR pu_zone IN (SELECT locationid FROM zone_dimension WHERE is_control) AS vs_uptown,
           ['1 Night (0-5)', '2 Morning (6-9)', '3 Midday (10-15)', '4 Evening (16-19)', '5 Late (20-23)']
               [len(list_filter([0, 6, 10, 16, 20], lambda start: start <= hour))] AS time_block
    FROM clean_trips
    WHERE trip_group <> 'boundary' AND company <> 'Other'
), members AS (
    SELECT 'all outside' AS panel, * FROM trips WHERE company = 'Uber'
    UNION ALL
    SELECT company, * FROM trips WHERE vs_uptown
    UNION ALL
    SELECT time_block, * FROM trips WHERE company = 'Uber' AND vs_uptown
), cells AS (
    SELECT panel, trip_date, g, unnest(['trips', 'avg_cost', 'avg_base_fare', 'mph', 'pay_hr']) AS outcome,
           unnest([count(*), sum(rider_cost) / count(*), avg(base_fare), sum(miles) / sum(trip_seconds),
                   sum(driver_pay) / sum(trip_seconds)]) AS level
    FROM members
    GROUP BY panel, trip_date, g
), fits AS (
    SELECT *, unnest(if(panel IN ('all outside', 'Uber'), ['plain', 'with trends'], ['plain'])) AS spec, g AS effect,
           trip_date >= '2025-01-05' AS applies
    FROM cells
    WHERE year(trip_date) IN (2024, 2025)
    UNION ALL
    SELECT *, 'by month', date_diff('month', DATE '2022-12-01', trip_date), strftime(trip_date, '%Y-%m') <> '2024-11'
    FROM cells
    WHERE year(trip_date) BETWEEN 2023 AND 2025 AND panel = 'all outside' AND outcome = 'trips'
    UNION ALL
    SELECT * EXCLUDE (start), start::DATE::VARCHAR, g, trip_date >= start
    FROM (SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS start FROM cells)
    WHERE year(trip_date) IN (2023, 2024) AND panel = 'all outside' AND outcome = 'trips'
), entries AS (
    SELECT concat_ws('/', panel, outcome, spec) AS fit, trip_date, g,
           unnest([0, 7 * g - isodow(trip_date) + 1, 21 + g, 100 + effect][:if(g = 0, 1, 4)]) AS term,
           unnest([ln(level), 1, if(spec = 'with trends', (trip_date - DATE '2024-01-01') / 365, 0), applies::INTEGER]
                      [:if(g = 0, 1, 4)]) AS x
    FROM fits
    WHERE level > 0
)
SELECT fit, trip_date, g, term, coalesce(x, 0) - avg(coalesce(x, 0)) OVER (PARTITION BY fit, trip_date, term) AS x
FROM (SELECT fit, trip_date, g FROM entries WHERE term = 0)
JOIN (SELECT DISTINCT fit, trip_date, term FROM entries WHERE x <> 0 OR term = 0) USING (fit, trip_date)
LEFT JOIN entries USING (fit, trip_date, g, term)
