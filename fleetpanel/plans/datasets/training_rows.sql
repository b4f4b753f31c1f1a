-- The earning days of the kept series.
-- uses: daily_panel, series_coverage
SELECT
    date, spot_id, vehicle_type,
    (date - min(date) OVER ())::INT AS time_idx,
    CASE WHEN date <= max(date) OVER () - 20 THEN 'train' ELSE 'validation' END AS split,
    inventory_est, rev_per_vehicle
FROM daily_panel
JOIN series_coverage USING (spot_id, vehicle_type)
WHERE is_kept AND date <= DATE '2024-12-31' AND rev_per_vehicle > 0
