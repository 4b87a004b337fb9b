-- uses: daily_estimates, treated_groups
SELECT company, outcome, grp, coalesce(cells, 0) AS cells, effect_pct, ci_low, ci_high, p_value
FROM (
    SELECT *, unnest(['trips', 'avg_cost', 'mph']) AS outcome
    FROM (SELECT *, unnest(['Uber', 'Lyft', 'Yellow']) AS company FROM treated_groups)
)
LEFT JOIN daily_estimates ON effect = number AND fit = concat_ws('/', company, outcome, 'plain')
