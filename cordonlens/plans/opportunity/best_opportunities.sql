-- uses: run_positioning_opportunity
SELECT rank_no, segment_id, segment_name, time_block, trips_2025_k, wait_change_min, margin_per_trip, driver_pay_per_hr,
       at_risk_k_mid, margin_m_mid
FROM run_positioning_opportunity
WHERE rank_no <= 10
