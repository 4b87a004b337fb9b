-- uses: daily_estimates, treated_groups
SELECT time_block, outcome, grp, coalesce(cells, 0) AS cells, effect_pct, ci_low, ci_high, p_value
FROM (
    SELECT *, unnest(['1 Night (0-5)', '2 Morning (6-9)', '3 Midday (10-15)', '4 Evening (16-19)', '5 Late (20-23)'])
                  AS time_block
    FROM (SELECT *, unnest(['trips', 'mph']) AS outcome FROM treated_groups)
)
LEFT JOIN daily_estimates ON effect = number AND fit = concat_ws('/', time_block, outcome, 'plain')
