-- uses: daily_estimates, treated_groups
SELECT outcome, spec, grp, effect_pct, ci_low, ci_high, p_value
FROM (
    SELECT *, unnest(['trips', 'avg_cost', 'mph', 'pay_hr']) AS outcome
    FROM (SELECT *, unnest(['plain', 'with trends']) AS spec FROM treated_groups)
)
LEFT JOIN daily_estimates ON effect = number AND fit = concat_ws('/', 'Uber', outcome, spec)
