-- The panel with all of its features.
-- uses: daily_panel, calendar_days, lag_features, region_features, weather_scores
SELECT
    date, spot_id, vehicle_type,
    dow, week, month, quarter, is_holiday, is_weekend, is_offday, offday_run,
    inventory_est, total_rev, vehicle_count, coupon_count,
    lag_1, lag_7, lag_28, roll_mean_7, roll_std_7,
    has_inventory, rent_flag, utilization_7, coupon_flag_prev1, coupon_count_lag7,
    region_code, t, rh, p, w, s, weather_score, yesterday.rain AS rain_mm_lag1,
    total_rev_log1p, rev_per_vehicle, rev_per_vehicle_log1p,
    region_vehicle_mean_rev, region_total_rev, region_vehicle_count, region_rev_per_vehicle
FROM daily_panel
JOIN calendar_days USING (date)
JOIN lag_features USING (date, spot_id, vehicle_type)
JOIN region_features USING (date, spot_id, vehicle_type)
LEFT JOIN weather_scores USING (region_code, date)
LEFT JOIN (SELECT region_code, date + 1 AS date, p AS rain FROM weather_scores) yesterday USING (region_code, date)
