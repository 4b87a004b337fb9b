-- uses: run_positioning_opportunity
SELECT coalesce(segment_name, 'TOTAL') AS segment_name, grouping(segment_name) = 1 AS is_total,
       coalesce(sum(margin_m_low), 0) AS margin_m_low, coalesce(sum(margin_m_mid), 0) AS margin_m_mid,
       coalesce(sum(margin_m_high), 0) AS margin_m_high
FROM run_positioning_opportunity
WHERE segment_name IS NOT NULL
GROUP BY ROLLUP (segment_name)
