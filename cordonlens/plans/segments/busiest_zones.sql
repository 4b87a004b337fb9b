-- uses: zone_kpi_changes
SELECT segment_id, count(*)::INTEGER AS zones, sum(trips_2024)::BIGINT AS trips_2024,
       coalesce(string_agg(zone_name, ', ' ORDER BY place), '') AS zone_names
FROM (
    SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY trips_2024 DESC, locationid) AS place
    FROM zone_kpi_changes JOIN zone_segments USING (locationid)
)
WHERE place <= 5
GROUP BY segment_id
