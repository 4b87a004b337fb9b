-- uses: daily_estimates, treated_groups
SELECT false_start, grp, effect_pct, ci_low, ci_high, p_value
FROM (
    SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS false_start
    FROM treated_groups
)
LEFT JOIN daily_estimates ON effect = number AND fit = 'all outside/trips/' || false_start
