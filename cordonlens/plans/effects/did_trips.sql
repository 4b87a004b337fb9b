-- uses: daily_estimates, treated_groups
SELECT grp || '_post' AS term, coef, se, p_value, effect_pct, ci_low AS ci_low_pct, ci_high AS ci_high_pct
FROM treated_groups LEFT JOIN daily_estimates ON effect = number AND fit = 'all outside/trips/plain'
