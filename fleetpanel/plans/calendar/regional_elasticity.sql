-- Least squares of y on a = ln W, b = ln H and c = a * b, by eliminating one regressor at a time.
-- uses: detrended_rpv, base_day_factor
WITH days AS (
    SELECT scope, ln(weekday_factor) AS a, ln(holiday_factor) AS b, a * b AS c, ln(detrended_rev_per_vehicle) AS y
    FROM detrended_rpv
    JOIN base_day_factor USING (date)
    WHERE detrended_rev_per_vehicle > 0
),
moments AS (
    SELECT
        scope, count(*) AS n, min(y) < max(y) AS y_varies,
        avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c, avg(y) AS mean_y,
        var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc, var_pop(y) AS yy,
        covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
        covar_pop(y, a) AS ya, covar_pop(y, b) AS yb, covar_pop(y, c) AS yc
    FROM days
    GROUP BY scope
),
reduced AS (
    SELECT
        *,
        bb - ab * ab / aa AS bb_a,
        bc - ab * ac / aa AS bc_a,
        yb - ab * ya / aa AS yb_a,
        cc - ac * ac / aa - bc_a * bc_a / bb_a AS cc_ab,
        yc - ac * ya / aa - bc_a * yb_a / bb_a AS yc_ab
    FROM moments
),
solved AS (
    SELECT
        scope,
        yc_ab / cc_ab AS beta_interaction,
        (yb_a - bc_a * beta_interaction) / bb_a AS beta_holiday,
        (ya - ab * beta_holiday - ac * beta_interaction) / aa AS beta_weekday
    FROM reduced
    WHERE least(aa, bb, cc) > 1e-20 AND bb_a > 1e-10 * bb AND cc_ab > 1e-10 * cc
)
SELECT
    scope,
    coalesce(n, 0) AS n_days,
    mean_y - beta_weekday * mean_a - beta_holiday * mean_b - beta_interaction * mean_c AS intercept,
    beta_weekday, beta_holiday, beta_interaction,
    CASE WHEN y_varies THEN (beta_weekday * ya + beta_holiday * yb + beta_interaction * yc) / yy END AS r_squared,
    beta_weekday + beta_interaction * ln(1.5) AS long_holiday_elasticity
FROM (SELECT DISTINCT scope FROM detrended_rpv)
LEFT JOIN moments USING (scope)
LEFT JOIN solved USING (scope)
