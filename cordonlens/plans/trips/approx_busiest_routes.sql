-- uses: clean_trips
SELECT if(trip_date < '2025-01-05', 'before', 'after') AS period, pu_zone, do_zone, trip_group, count(*) AS trips,
       (sum(count(*)) OVER (PARTITION BY period))::BIGINT AS period_trips
FROM clean_trips
GROUP BY period, pu_zone, do_zone, trip_group
QUALIFY 500 * trips >= period_trips
