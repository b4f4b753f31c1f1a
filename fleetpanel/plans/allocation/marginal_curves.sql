-- The revenue that the vehicle at each nearby level adds.
-- uses: _horizon_lines, current_allocation
SELECT
    spot_id, vehicle_type, level, n_vehicles,
    base + slope * level AS mean_rpv,
    level * mean_rpv - (level - 1) * (base + slope * (level - 1)) AS delta
FROM (SELECT *, unnest(generate_series(greatest(1, n_vehicles - 1), n_vehicles + 2)) AS level FROM current_allocation)
JOIN _horizon_lines USING (spot_id, vehicle_type)
