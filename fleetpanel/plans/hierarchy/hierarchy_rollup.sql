-- Daily sums per node.
-- uses: daily_panel, _node_members
SELECT unique_id, level, date AS ds, sum(coalesce(rev_per_vehicle, 0)) AS y, sum(total_rev) AS total_rev
FROM daily_panel
JOIN (
    SELECT *, unnest([region_node, spot_node, series_node]) AS unique_id, unnest(['region', 'spot', 'series']) AS level
    FROM _node_members
) USING (spot_id, vehicle_type)
GROUP BY ALL
