-- uses: clean_trips
SELECT left(month::VARCHAR, 7) AS month,
       nullif(count_if(dataset = 'fhvhv' AND company <> 'Other'), 0) / 1000000 AS rideshare_m,
       nullif(count_if(dataset = 'yellow'), 0) / 1000000 AS yellow_m,
       sum(cbd_fee) / 1000000 AS toll_m
FROM clean_trips
GROUP BY clean_trips.month
