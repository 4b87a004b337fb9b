-- uses: clean_trips
SELECT month, company, count(*) AS trips, sum(cbd_fee) AS toll_revenue, count(*) FILTER (cbd_fee > 0) AS tolled_trips
FROM clean_trips
WHERE company <> 'Other'
GROUP BY month, company
