-- uses: zone_kpi_changes
WITH long AS (
    SELECT locationid, unnest([1, 2, 3, 4, 5]) AS feature,
           unnest([trips_pct, cost_pct, speed_pct, pay_hr_pct, wait_change_min]) AS x
    FROM zone_kpi_changes
), clipped AS (
    SELECT locationid, feature, least(greatest(x, quantile_cont(x, 0.01) OVER f), quantile_cont(x, 0.99) OVER f) AS x
    FROM long
    WINDOW f AS (PARTITION BY feature)
), scaled AS (
    SELECT locationid, feature, if(min(x) OVER f = max(x) OVER f, 0, (x - avg(x) OVER f) / stddev_pop(x) OVER f) AS z
    FROM clipped
    WINDOW f AS (PARTITION BY feature)
)
SELECT locationid, z[1] AS z_trips_pct, z[2] AS z_cost_pct, z[3] AS z_speed_pct, z[4] AS z_pay_hr_pct,
       z[5] AS z_wait_change_min
FROM (SELECT locationid, list(z ORDER BY feature) AS z FROM scaled GROUP BY locationid)
