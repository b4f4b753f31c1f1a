-- Each series of a known region with the three nodes that it belongs to.
-- uses: _regional_panel
SELECT DISTINCT
    spot_id, vehicle_type,
    region_code::VARCHAR AS region_node,
    region_node || '/' || spot_id AS spot_node,
    spot_node || '/' || vehicle_type AS series_node
FROM _regional_panel
WHERE region_code IS NOT NULL
