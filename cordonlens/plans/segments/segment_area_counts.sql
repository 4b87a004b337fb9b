-- uses: zone_kpi_changes
WITH members AS (
    SELECT locationid, segment_id, area
    FROM zone_kpi_changes JOIN zone_segments USING (locationid)
    WHERE area IS NOT NULL
), grid AS (
    SELECT DISTINCT segment_id, unnest((SELECT list(DISTINCT area) FROM members)) AS area FROM members
)
SELECT segment_id, area, count(locationid) AS zones
FROM grid LEFT JOIN members USING (segment_id, area)
GROUP BY segment_id, area
