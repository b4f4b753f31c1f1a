-- The target standardized by its series' training rows, or else by the fleet's.
-- uses: training_rows
WITH train AS (SELECT * FROM training_rows WHERE split = 'train'),
own AS (
    SELECT spot_id, vehicle_type, avg(rev_per_vehicle) AS mean, stddev_samp(rev_per_vehicle) AS deviation
    FROM train
    GROUP BY ALL
),
described AS (
    SELECT
        date, spot_id, vehicle_type, split, rev_per_vehicle,
        coalesce(mean, (SELECT avg(rev_per_vehicle) FROM train)) AS y_center,
        CASE WHEN mean IS NULL THEN (SELECT stddev_samp(rev_per_vehicle) FROM train) ELSE deviation END AS spread
    FROM training_rows
    LEFT JOIN own USING (spot_id, vehicle_type)
)
SELECT
    * EXCLUDE (spread),
    CASE WHEN spread >= 0.001 THEN spread ELSE 1 END AS y_scale,
    CASE WHEN abs(rev_per_vehicle - y_center) / y_scale < 1e-9 THEN 0 ELSE (rev_per_vehicle - y_center) / y_scale END AS y_z
FROM described
