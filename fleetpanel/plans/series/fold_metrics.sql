-- The per-series model refitted and scored in each time-ordered fold.
-- uses: _fold_rows
WITH earning AS (
    SELECT fold, role, spot_id, vehicle_type, isodow(date) AS dow, inventory_est AS x, rev_per_vehicle AS y
    FROM _fold_rows
    WHERE rev_per_vehicle > 0
),
lines AS (
    SELECT
        fold, spot_id, vehicle_type,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) ELSE avg(y) END AS intercept,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope
    FROM earning
    WHERE role = 'train'
    GROUP BY ALL
    HAVING count(*) >= 60
),
residuals AS (
    SELECT *, y - intercept - slope * x AS r FROM earning JOIN lines USING (fold, spot_id, vehicle_type)
),
misses AS (
    SELECT *, r - coalesce(avg(r) FILTER (role = 'train') OVER (PARTITION BY fold, spot_id, vehicle_type, dow), 0) AS e
    FROM residuals
),
per_fold AS (
    SELECT
        fold::VARCHAR AS fold,
        count(*) AS n_rows,
        sqrt(avg(e * e)) AS rmse,
        CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2,
        sum(abs(e)) / greatest(sum(abs(y)), 0.001) AS wape
    FROM misses
    WHERE role = 'validation'
    GROUP BY ALL
)
SELECT * FROM per_fold
UNION ALL
SELECT 'mean', sum(n_rows)::BIGINT, avg(rmse), avg(r2), avg(wape) FROM per_fold HAVING count(*) > 0
