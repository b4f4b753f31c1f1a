-- Z-scores by the training rows' statistics, worked out in long form.
-- uses: model_inputs
WITH numbers AS (
    SELECT
        date, spot_id, vehicle_type, split, ln(1 + rev_per_vehicle) AS target,
        day_to_offday, offday_run, rain_mm_lag1, rh, w, inventory_est, has_inventory,
        avg_vehicle_age_inv, avg_standard_rate_inv, lag_1, lag_7, lag_28, roll_mean_7, roll_std_7,
        utilization_7, vehicle_count, coupon_count, coupon_flag_prev1, coupon_count_lag7,
        coupon_per_vehicle, region_total_rev, region_vehicle_count, region_rev_per_vehicle,
        region_vehicle_mean_rev
    FROM model_inputs
),
cells AS (
    SELECT * REPLACE (coalesce(x, 0) AS x)
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (date, spot_id, vehicle_type, split))))
),
scales AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS scale
    FROM cells
    WHERE split = 'train'
    GROUP BY ALL
),
scaled AS (
    SELECT date, spot_id, vehicle_type, split, 'z_' || name AS name, (x - mean) / scale AS z
    FROM cells
    LEFT JOIN scales USING (name)
)
SELECT * FROM scaled PIVOT (first(CASE WHEN abs(z) < 1e-9 THEN 0 ELSE z END) FOR name IN (
    z_target, z_day_to_offday, z_offday_run, z_rain_mm_lag1, z_rh, z_w, z_inventory_est,
    z_has_inventory, z_avg_vehicle_age_inv, z_avg_standard_rate_inv, z_lag_1, z_lag_7, z_lag_28,
    z_roll_mean_7, z_roll_std_7, z_utilization_7, z_vehicle_count, z_coupon_count,
    z_coupon_flag_prev1, z_coupon_count_lag7, z_coupon_per_vehicle, z_region_total_rev,
    z_region_vehicle_count, z_region_rev_per_vehicle, z_region_vehicle_mean_rev
))
