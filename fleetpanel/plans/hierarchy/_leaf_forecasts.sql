-- Each series' base forecast and mean, beside those of its spot and its region.
-- uses: node_baselines, _node_members
WITH gathered AS (
    SELECT
        region_node, spot_node, series_node, ds,
        max(y_seasonal) FILTER (level = 'series') AS own_y,
        max(y_seasonal) FILTER (level = 'spot') AS spot_y,
        max(y_seasonal) FILTER (level = 'region') AS region_y,
        max(hist_mean) FILTER (level = 'series') AS own_mean,
        max(hist_mean) FILTER (level = 'spot') AS spot_mean,
        max(hist_mean) FILTER (level = 'region') AS region_mean
    FROM (SELECT *, unnest([region_node, spot_node, series_node]) AS unique_id FROM _node_members)
    JOIN node_baselines USING (unique_id)
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER (PARTITION BY spot_node, ds) AS n_in_spot,
    count(*) OVER (PARTITION BY region_node, ds) AS n_in_region
FROM gathered
