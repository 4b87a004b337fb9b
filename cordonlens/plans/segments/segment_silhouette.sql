-- uses: scale_zone_features
WITH points AS (
    SELECT locationid, segment_id, [z_trips_pct, z_cost_pct, z_speed_pct, z_pay_hr_pct, z_wait_change_min] AS z
    FROM scale_zone_features JOIN zone_segments USING (locationid)
), means AS (
    SELECT p.locationid, p.segment_id, q.segment_id AS other, avg(list_distance(p.z, q.z)) AS distance
    FROM points p LEFT JOIN points q ON p.locationid <> q.locationid
    GROUP BY p.locationid, p.segment_id, q.segment_id
)
SELECT locationid, segment_id, min(distance) FILTER (other = segment_id) AS own_distance,
       min(distance) FILTER (other <> segment_id) AS other_distance,
       CASE WHEN other_distance IS NULL THEN NULL
            WHEN own_distance IS NULL OR own_distance + other_distance = 0 THEN 0
            ELSE (other_distance - own_distance) / greatest(own_distance, other_distance) END AS silhouette
FROM means
GROUP BY locationid, segment_id
