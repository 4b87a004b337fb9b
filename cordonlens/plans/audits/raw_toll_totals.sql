SELECT file_month, count(*) AS trips, sum(cbd_congestion_fee) AS toll_revenue FROM rideshare_trips GROUP BY file_month
