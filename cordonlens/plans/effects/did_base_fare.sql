-- uses: daily_estimates, treated_groups
SELECT spec, grp, effect_pct, ci_low, ci_high, p_value
FROM (SELECT *, unnest(['plain', 'with trends']) AS spec FROM treated_groups)
LEFT JOIN daily_estimates ON effect = number AND fit = 'Uber/avg_base_fare/' || spec
