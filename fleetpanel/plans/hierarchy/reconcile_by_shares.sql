-- The series' values by each method, summed into every node above them.
-- uses: node_baselines, _leaf_forecasts
SELECT
    unique_id, level, ds, y_seasonal AS y_base,
    sum(own_y) AS bottom_up,
    sum(region_y * CASE WHEN region_mean = 0 THEN 1 / n_in_region ELSE own_mean / region_mean END) AS top_down,
    sum(spot_y * CASE WHEN spot_mean = 0 THEN 1 / n_in_spot ELSE own_mean / spot_mean END) AS middle_out
FROM (SELECT *, unnest([region_node, spot_node, series_node]) AS unique_id FROM _leaf_forecasts)
JOIN node_baselines USING (unique_id, ds)
GROUP BY ALL
