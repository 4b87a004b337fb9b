-- uses: daily_estimates, treated_groups
SELECT if(model = 'plain', 'plain DiD', 'with group trends') AS spec, grp, effect_pct, ci_low, ci_high, p_value
FROM (SELECT *, unnest(['plain', 'with trends']) AS model FROM treated_groups)
LEFT JOIN daily_estimates ON effect = number AND fit = 'all outside/trips/' || model
