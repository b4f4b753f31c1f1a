-- The training rows with all inputs.
-- uses: training_rows, build_feature_store, calendar_days, inventory_attributes
SELECT
    date, spot_id, vehicle_type, time_idx, split, rev_per_vehicle, region_code,
    dow, week, month, quarter, is_weekend, is_holiday,
    day_to_offday, offday_run, rain_mm_lag1, rh, w, inventory_est, has_inventory,
    avg_vehicle_age_inv, avg_standard_rate_inv,
    lag_1, lag_7, lag_28, roll_mean_7, roll_std_7, utilization_7,
    vehicle_count, coupon_count, coupon_flag_prev1, coupon_count_lag7,
    coupon_count / nullif(vehicle_count, 0) AS coupon_per_vehicle,
    region_total_rev, region_vehicle_count, region_rev_per_vehicle, region_vehicle_mean_rev
FROM (SELECT date, spot_id, vehicle_type, time_idx, split FROM training_rows)
JOIN build_feature_store USING (date, spot_id, vehicle_type)
JOIN (SELECT date, day_to_offday FROM calendar_days) USING (date)
JOIN inventory_attributes USING (date, spot_id, vehicle_type, inventory_est)
