-- uses: clean_trips
SELECT month, company, trip_group, count(*) AS trips, count(*) FILTER (cbd_fee > 0) AS tolled_trips,
       count(*) FILTER (cbd_fee < owed) AS undercharged, count(*) FILTER (cbd_fee > owed) AS overcharged,
       sum(owed) AS toll_owed, sum(cbd_fee) AS toll_charged
FROM (
    SELECT *,
           if(trip_date < '2025-01-05' OR trip_group = 'outside', 0, if(company = 'Yellow', 0.75, 1.5))::DOUBLE AS owed
    FROM clean_trips
    WHERE trip_group <> 'boundary'
)
GROUP BY month, company, trip_group
