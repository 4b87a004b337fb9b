-- uses: clean_trips
SELECT company, trip_group, count(*) AS trips, sum(cbd_fee) AS toll, sum(rider_cost) / count(*) AS avg_cost,
       3600 * sum(miles) / sum(trip_seconds) AS mph
FROM clean_trips
WHERE month = '2025-01-01'
GROUP BY company, trip_group
