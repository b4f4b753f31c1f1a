-- The per-series model's forecast on every panel row of its series.
-- uses: daily_panel, fit_series_model
SELECT p.*, y_mean, y_std, slope, intercept + slope * inventory_est + dow_effect AS y_hat
FROM daily_panel p
JOIN fit_series_model m ON m.spot_id = p.spot_id AND m.vehicle_type = p.vehicle_type AND dow = isodow(date) - 1
