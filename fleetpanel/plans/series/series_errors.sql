-- Errors per series, of the model and of the series' mean.
-- uses: series_backtest, fit_series_model
SELECT
    spot_id, vehicle_type,
    count(*) AS n_days,
    avg(abs(y_true - y_hat)) AS mae,
    sqrt(avg(pow(y_true - y_hat, 2))) AS rmse,
    sum(abs(y_true - y_hat)) / greatest(sum(abs(y_true)), 0.001) AS wape,
    sum(abs(y_true - y_mean)) / greatest(sum(abs(y_true)), 0.001) AS baseline_wape
FROM series_backtest
JOIN fit_series_model USING (spot_id, vehicle_type)
WHERE y_true IS NOT NULL AND dow = 0
GROUP BY ALL
