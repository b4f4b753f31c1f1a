-- The panel by Monday-to-Sunday week.
-- uses: daily_panel
SELECT
    date + (7 - isodow(date))::INT AS week_end,
    spot_id,
    vehicle_type,
    count(*)::INT AS n_days,
    sum(total_rev) AS total_rev,
    sum(coupon_count)::BIGINT AS coupon_count,
    avg(inventory_est) AS mean_inventory,
    sum(total_rev) / nullif(avg(inventory_est), 0) AS rev_per_vehicle
FROM daily_panel
GROUP BY ALL
