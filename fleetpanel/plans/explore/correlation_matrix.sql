-- Pairwise-complete correlations, from the store in long form.
-- uses: build_feature_store
WITH numbers AS (
    SELECT row_number() OVER () AS row_id, COLUMNS(*)::DOUBLE
    FROM (
        SELECT
            offday_run, rain_mm_lag1, rh, w, inventory_est, has_inventory, lag_1, lag_7, lag_28,
            roll_mean_7, roll_std_7, utilization_7, vehicle_count, coupon_count,
            coupon_flag_prev1, coupon_count_lag7, region_total_rev, region_vehicle_count,
            region_rev_per_vehicle, region_vehicle_mean_rev, rev_per_vehicle
        FROM build_feature_store
        -- A row of nulls counts for nothing, but keeps every pair in when the store is empty.
        UNION ALL BY NAME
        SELECT NULL AS rh
    )
),
cells AS MATERIALIZED (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells a
    JOIN cells b USING (row_id)
)
SELECT
    feature_a, feature_b,
    count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
