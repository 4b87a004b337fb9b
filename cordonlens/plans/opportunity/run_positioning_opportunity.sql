-- uses: segment_economics
SELECT (row_number() OVER (ORDER BY minutes_k * margin_per_trip DESC NULLS LAST, segment_id, time_block))::INTEGER
           AS rank_no,
       segment_id, segment_name, time_block, trips_2025 / 1000 AS trips_2025_k, trips_change_pct, wait_2025_min,
       wait_change_min, margin_per_trip, driver_pay_per_hr,
       0.02 * minutes_k AS at_risk_k_low, at_risk_k_low * margin_per_trip / 1000 AS margin_m_low,
       0.05 * minutes_k AS at_risk_k_mid, at_risk_k_mid * margin_per_trip / 1000 AS margin_m_mid,
       0.08 * minutes_k AS at_risk_k_high, at_risk_k_high * margin_per_trip / 1000 AS margin_m_high
FROM (SELECT *, trips_2025 * wait_change_min * 12 / 11000 AS minutes_k FROM segment_economics WHERE wait_change_min > 0)
