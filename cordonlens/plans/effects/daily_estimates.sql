-- uses: daily_designs
-- Sweeping the cross products on each term in turn leaves the coefficients in column 0 and minus the inverse beside
-- them. A term that depends on earlier ones is skipped, and an effect that such a term leans on is unidentified.
WITH RECURSIVE products AS MATERIALIZED (
    SELECT fit, a.term AS i, b.term AS j, sum(a.x * b.x) AS v
    FROM daily_designs a JOIN daily_designs b USING (fit, trip_date, g)
    GROUP BY fit, i, j
), terms AS MATERIALIZED (
    SELECT fit, i AS term, row_number() OVER (PARTITION BY fit ORDER BY i) - 1 AS step FROM products WHERE i = j
), sweeps AS (
    SELECT fit, 0::BIGINT AS step, i, j, coalesce(v, 0) AS v, false AS i_swept, false AS j_swept
    FROM (SELECT fit, a.term AS i, b.term AS j FROM terms a JOIN terms b USING (fit))
    LEFT JOIN products USING (fit, i, j)
    UNION ALL
    SELECT fit, step, i, j,
           CASE WHEN diagonal < 1e-8 THEN v WHEN i = term AND j = term THEN -1 / diagonal
                WHEN term IN (i, j) THEN v / diagonal ELSE v - in_row * in_column / diagonal END,
           i_swept OR (i = term AND diagonal >= 1e-8), j_swept OR (j = term AND diagonal >= 1e-8)
    FROM (
        SELECT terms.*, i, j, v, i_swept, j_swept,
               max(if(i = term AND j = term, v, NULL)) OVER (PARTITION BY terms.fit) AS diagonal,
               max(if(j = term, v, NULL)) OVER (PARTITION BY terms.fit, i) AS in_row,
               max(if(i = term, v, NULL)) OVER (PARTITION BY terms.fit, j) AS in_column
        FROM sweeps JOIN terms ON terms.fit = sweeps.fit AND terms.step = sweeps.step + 1
    )
), solved AS MATERIALIZED (
    SELECT * FROM sweeps WHERE i_swept QUALIFY step = max(step) OVER (PARTITION BY fit)
), residuals AS MATERIALIZED (
    SELECT fit, trip_date, g, date_trunc('week', trip_date) AS week, sum(x * if(term = 0, 1, -v)) AS residual
    FROM daily_designs LEFT JOIN (SELECT fit, i AS term, v FROM solved WHERE j = 0) USING (fit, term)
    GROUP BY fit, trip_date, g
), scores AS (
    SELECT fit, i, sum(v * x * residual) AS score
    FROM daily_designs
    JOIN residuals USING (fit, trip_date, g)
    JOIN (SELECT fit, i, j AS term, v FROM solved WHERE i > 100 AND j_swept) USING (fit, term)
    GROUP BY fit, i, week
), effects AS (
    SELECT fit, i, max(v) FILTER (j = 0) AS coef, count(*) FILTER (j_swept) AS swept
    FROM solved
    GROUP BY fit, i
    HAVING bool_and(j = 0 OR j_swept OR abs(v) < 1e-7)
), sizes AS (
    SELECT fit, count(*) AS cells, count(DISTINCT trip_date) AS dates, count(DISTINCT week) AS weeks,
           unnest(range(101, 137)) AS i
    FROM residuals
    GROUP BY fit
)
SELECT fit, i - 100 AS effect, cells, coef,
       if(weeks > 1 AND cells > dates + swept,
          sqrt(squares * weeks / (weeks - 1) * (cells - 1) / (cells - dates - swept)), NULL) AS se,
       100 * exp(coef) - 100 AS effect_pct,
       100 * exp(coef - 1.96 * se) - 100 AS ci_low,
       100 * exp(coef + 1.96 * se) - 100 AS ci_high,
       if(se > 1e-9, abs(coef) / se, NULL) AS z,
       -- The normal distribution's two tails: by its power series near zero, and by a continued fraction further out.
       sqrt(2 / pi()) * exp(-z * z / 2) AS height,
       if(z < 3, 1 - height * z * list_reduce(range(99, 1, -2)::DOUBLE[], lambda rest, k: 1 + rest * z * z / k, 1),
          height / z / list_reduce(range(99, 0, -1)::DOUBLE[], lambda rest, k: 1 + k / z / z / rest, 1)) AS p_value
FROM sizes
LEFT JOIN (FROM effects JOIN (SELECT fit, i, sum(score * score) AS squares FROM scores GROUP BY fit, i) USING (fit, i))
    USING (fit, i)
