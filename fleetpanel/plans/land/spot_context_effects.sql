-- Correlations of the spots' yields with land price and with residents.
-- uses: daily_panel, enrich_spots
WITH yields AS (
    SELECT spot_id, sum(total_rev) / nullif(sum(inventory_est), 0) AS y FROM daily_panel GROUP BY ALL
),
pairs AS (
    SELECT y, unnest(['land_price', 'residents']) AS factor, unnest([land_price, residents]) AS x
    FROM yields
    JOIN enrich_spots USING (spot_id)
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY factor ORDER BY x) + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY factor ORDER BY y) + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    factor,
    count(x) AS n_spots,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM (VALUES ('land_price'), ('residents')) factors (factor)
LEFT JOIN ranked USING (factor)
GROUP BY ALL
