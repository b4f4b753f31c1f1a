-- Pinball loss and coverage per type and quantile.
-- uses: quantile_bands
WITH misses AS (
    SELECT
        vehicle_type,
        unnest([10, 25, 50, 75, 90]) AS quantile_pct,
        y_true - unnest([y_q10, y_q25, y_q50, y_q75, y_q90]) AS e
    FROM quantile_bands
)
SELECT
    vehicle_type, quantile_pct,
    count(*) AS n_rows,
    avg(greatest(quantile_pct / 100 * e, (quantile_pct / 100 - 1) * e)) AS pinball_loss,
    avg((e <= 0)::INT) AS share_below
FROM misses
WHERE e IS NOT NULL
GROUP BY ALL
