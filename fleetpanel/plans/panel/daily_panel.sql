-- Every day, spot and type, with inventory counted vehicle by vehicle.
-- uses: daily_summary, _lot_days, _period_days
WITH series AS (
    SELECT spot_id, unnest((SELECT list(DISTINCT vehicle_type) FROM daily_summary)) AS vehicle_type
    FROM (SELECT DISTINCT spot_id FROM daily_summary)
),
grid AS (SELECT unnest((SELECT list(date) FROM _period_days)) AS date, * FROM series),
stock AS (SELECT date, spot_id, vehicle_type, count(*) AS n FROM _lot_days GROUP BY ALL),
filled AS (
    SELECT
        date, spot_id, vehicle_type,
        coalesce(n, 0) AS inventory_est,
        coalesce(total_rev, 0) AS total_rev,
        coalesce(vehicle_count, 0) AS vehicle_count,
        coalesce(coupon_count, 0) AS coupon_count
    FROM grid
    LEFT JOIN stock USING (date, spot_id, vehicle_type)
    LEFT JOIN daily_summary USING (date, spot_id, vehicle_type)
)
SELECT
    *,
    (inventory_est > 0)::INT AS has_inventory,
    (total_rev > 0)::INT AS rent_flag,
    total_rev / nullif(inventory_est, 0) AS rev_per_vehicle,
    CASE WHEN total_rev > -1 THEN ln(1 + total_rev) END AS total_rev_log1p,
    CASE WHEN coalesce(rev_per_vehicle, 0) > -1 THEN ln(1 + coalesce(rev_per_vehicle, 0)) END AS rev_per_vehicle_log1p
FROM filled
