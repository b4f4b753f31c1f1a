-- Forecasts and actuals after the cutoff.
-- uses: _series_forecasts, training_rows
SELECT
    spot_id, vehicle_type,
    (date - (SELECT min(date) FROM training_rows))::INT AS time_idx,
    date, inventory_est, y_hat,
    CASE WHEN rev_per_vehicle > 0 THEN rev_per_vehicle END AS y_true
FROM _series_forecasts
WHERE date > DATE '2024-12-31'
