-- Lags and the previous seven days' statistics within each series.
-- uses: daily_panel
SELECT
    date, spot_id, vehicle_type,
    lag(total_rev, 1) OVER timeline AS lag_1,
    lag(total_rev, 7) OVER timeline AS lag_7,
    lag(total_rev, 28) OVER timeline AS lag_28,
    avg(total_rev) OVER last_week AS roll_mean_7,
    CASE
        WHEN stddev_samp(total_rev) OVER last_week < 0.001 THEN 0
        ELSE stddev_samp(total_rev) OVER last_week
    END AS roll_std_7,
    sum(rent_flag) OVER last_week / nullif(inventory_est, 0) AS utilization_7,
    coalesce(lag(coupon_count) OVER timeline > 0, FALSE)::INT AS coupon_flag_prev1,
    lag(coupon_count, 7) OVER timeline AS coupon_count_lag7
FROM daily_panel
WINDOW
    timeline AS (PARTITION BY spot_id, vehicle_type ORDER BY date),
    last_week AS (PARTITION BY spot_id, vehicle_type ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
