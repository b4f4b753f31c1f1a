-- A line per series, then the mean residual per weekday.
-- uses: training_rows
WITH train AS (
    SELECT spot_id, vehicle_type, (isodow(date) - 1)::INT AS dow, inventory_est AS x, rev_per_vehicle AS y
    FROM training_rows
    WHERE split = 'train'
),
lines AS (
    SELECT
        spot_id, vehicle_type,
        count(*) AS n_rows,
        avg(y) AS y_mean,
        CASE WHEN stddev_samp(y) >= 0.001 THEN stddev_samp(y) ELSE 1 END AS y_std,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) ELSE avg(y) END AS intercept,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope
    FROM train
    GROUP BY ALL
),
effects AS (
    SELECT spot_id, vehicle_type, dow, avg(y - intercept - slope * x) AS effect
    FROM train
    JOIN lines USING (spot_id, vehicle_type)
    GROUP BY ALL
)
SELECT spot_id, vehicle_type, dow, n_rows, y_mean, y_std, intercept, slope, coalesce(effect, 0) AS dow_effect
FROM (SELECT *, unnest(range(7))::INT AS dow FROM lines)
LEFT JOIN effects USING (spot_id, vehicle_type, dow)
