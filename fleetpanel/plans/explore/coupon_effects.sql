-- Stocked days by whether a coupon was used the day before.
-- uses: daily_panel, calendar_days, lag_features
WITH stocked AS (
    SELECT *, avg(rev_per_vehicle) OVER (PARTITION BY spot_id, vehicle_type, is_offday) AS usual
    FROM daily_panel
    JOIN calendar_days USING (date)
    JOIN lag_features USING (date, spot_id, vehicle_type)
    WHERE inventory_est > 0
)
SELECT
    vehicle_type, is_offday, coupon_flag_prev1,
    count(*) AS n_rows,
    avg(rev_per_vehicle) AS mean_rpv,
    avg(rent_flag) AS rented_share,
    sum(rev_per_vehicle) / nullif(sum(usual), 0) AS lift
FROM stocked
GROUP BY ALL
