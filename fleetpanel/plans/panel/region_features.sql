-- Regional means and daily totals on every panel row.
-- uses: _regional_panel
WITH by_type AS (
    SELECT region_code, vehicle_type, avg(total_rev_log1p) AS region_vehicle_mean_rev
    FROM _regional_panel
    GROUP BY ALL
),
by_day AS (
    SELECT region_code, date, sum(total_rev) AS region_total_rev, sum(vehicle_count)::BIGINT AS region_vehicle_count
    FROM _regional_panel
    GROUP BY ALL
)
SELECT
    date, spot_id, vehicle_type, region_code, region_vehicle_mean_rev, region_total_rev, region_vehicle_count,
    region_total_rev / nullif(region_vehicle_count, 0) AS region_rev_per_vehicle
FROM _regional_panel
LEFT JOIN by_type USING (region_code, vehicle_type)
LEFT JOIN by_day USING (region_code, date)
