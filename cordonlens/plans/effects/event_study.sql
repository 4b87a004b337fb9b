-- uses: daily_estimates, focal_trips
SELECT month, effect_pct, ci_low AS low, ci_high AS high
FROM (
    SELECT DISTINCT month
    FROM focal_trips
    WHERE trip_group <> 'boundary' AND year(month) BETWEEN 2023 AND 2025 AND month <> '2024-11-01'
)
LEFT JOIN daily_estimates
    ON effect = date_diff('month', DATE '2022-12-01', month) AND fit = 'all outside/trips/by month'
