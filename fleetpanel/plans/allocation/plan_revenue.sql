-- Each plan's latest valid lines, valued by the per-series model.
-- uses: _horizon_lines
WITH lines AS (
    SELECT *
    FROM fleet_plans
    WHERE planned_count >= 0
    QUALIFY row_number() OVER (PARTITION BY plan_name, spot_id, vehicle_type ORDER BY edited_at DESC, planned_count DESC) = 1
)
SELECT
    plan_name, vehicle_type,
    count(base) AS n_scored,
    count(*) - count(base) AS n_unscored,
    coalesce(sum(planned_count) FILTER (base IS NOT NULL), 0)::BIGINT AS n_vehicles,
    coalesce(sum(planned_count * (base + slope * planned_count)), 0) AS daily_revenue
FROM lines
LEFT JOIN _horizon_lines USING (spot_id, vehicle_type)
GROUP BY ALL
