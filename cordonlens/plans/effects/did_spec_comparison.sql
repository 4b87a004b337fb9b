-- uses: did_kpis
SELECT outcome, grp, plain.effect_pct AS effect_plain, trends.effect_pct AS effect_trends, plain.p_value AS p_plain,
       trends.p_value AS p_trends
FROM (FROM did_kpis WHERE spec = 'plain') plain JOIN (FROM did_kpis WHERE spec <> 'plain') trends USING (outcome, grp)
