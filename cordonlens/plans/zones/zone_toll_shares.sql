SELECT locationid AS zone_id, borough, zone_name, count(*) AS trips,
       floor(1000 * count(*) FILTER (cbd_congestion_fee > 0) / count(*) + 0.5) / 1000 AS pct_tolled,
       if(pct_tolled >= 0.8, 'tolled', if(pct_tolled > 0.05, 'boundary', 'neither')) AS zone_class
FROM rideshare_trips JOIN zone_lookup ON pulocationid = locationid AND dolocationid = locationid
WHERE pickup_datetime >= '2025-01-05'
GROUP BY locationid, borough, zone_name
HAVING count(*) > 1
