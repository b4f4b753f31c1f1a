-- The normal equations say: series + its spot + its region = b, the same sum of base forecasts.
-- All spots have equally many series, so summing them over a region and a spot solves them.
-- uses: node_baselines, _leaf_forecasts
WITH sums AS (
    SELECT
        *,
        sum(b) OVER (PARTITION BY spot_node, ds) AS spot_b,
        sum(b) OVER (PARTITION BY region_node, ds) AS region_b
    FROM (SELECT *, own_y + spot_y + region_y AS b FROM _leaf_forecasts)
),
solved AS (
    SELECT
        *,
        region_b / (1 + n_in_spot + n_in_region) AS region_x,
        (spot_b - n_in_spot * region_x) / (1 + n_in_spot) AS spot_x,
        b - spot_x - region_x AS x
    FROM sums
)
SELECT unique_id, level, ds, y_seasonal AS y_base, CASE WHEN abs(sum(x)) < 1e-6 THEN 0 ELSE sum(x) END AS y_hat
FROM (SELECT *, unnest([region_node, spot_node, series_node]) AS unique_id FROM solved)
JOIN node_baselines USING (unique_id, ds)
GROUP BY ALL
