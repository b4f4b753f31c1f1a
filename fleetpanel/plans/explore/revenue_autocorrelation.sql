-- Autocorrelation of daily revenue, by joining each day to those 1 to 28 days before.
-- uses: daily_panel, training_rows
WITH centred AS (
    SELECT date, spot_id, vehicle_type, total_rev - avg(total_rev) OVER (PARTITION BY spot_id, vehicle_type) AS d
    FROM daily_panel
    SEMI JOIN training_rows USING (spot_id, vehicle_type)
)
SELECT
    a.spot_id, a.vehicle_type, lag_days,
    CASE WHEN max(a.d) - min(a.d) >= 0.001 THEN coalesce(sum(a.d * b.d), 0) / sum(a.d * a.d) END AS acf
FROM (SELECT *, unnest(range(1, 29))::INT AS lag_days FROM centred) a
LEFT JOIN centred b ON b.spot_id = a.spot_id AND b.vehicle_type = a.vehicle_type AND b.date = a.date - lag_days
GROUP BY ALL
