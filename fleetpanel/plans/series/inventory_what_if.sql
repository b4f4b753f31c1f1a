-- The first 20 days after the cutoff, as they are and with one more vehicle.
-- uses: _series_forecasts
SELECT
    spot_id, vehicle_type,
    (date - DATE '2025-01-01')::INT AS dec_idx,
    date, inventory_est,
    y_hat AS pred_orig,
    y_hat + slope AS pred_cf,
    slope AS uplift,
    (y_hat + slope) * (inventory_est + 1) - y_hat * inventory_est AS revenue_uplift
FROM _series_forecasts
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-01-20'
