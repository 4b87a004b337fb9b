-- uses: segment_economics
SELECT * EXCLUDE (dollars) REPLACE (
           ['1 Night (12-6am)', '2 Morning (6-10am)', '3 Midday (10am-4pm)', '4 Evening (4-8pm)', '5 Late (8pm-12am)']
               [left(time_block, 1)::INTEGER] AS time_block
       ),
       0.02 * dollars AS opportunity_usd_low, 0.05 * dollars AS opportunity_usd_mid,
       0.08 * dollars AS opportunity_usd_high
FROM (
    SELECT *, trips_2025 * if(wait_change_min < 0, 0, wait_change_min) * margin_per_trip * 12 / 11 AS dollars
    FROM segment_economics
)
