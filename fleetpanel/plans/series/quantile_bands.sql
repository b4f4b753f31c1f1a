-- The back-test widened by the exact quantiles of the held-out scaled residuals.
-- uses: _series_forecasts, training_rows, series_backtest
WITH offsets AS (
    SELECT quantile_cont((f.rev_per_vehicle - y_hat) / y_std, [0.1, 0.25, 0.5, 0.75, 0.9]) AS z
    FROM _series_forecasts f
    JOIN training_rows USING (date, spot_id, vehicle_type)
    WHERE split = 'validation'
),
replayed AS (
    SELECT b.*, y_std, (SELECT z FROM offsets) AS z
    FROM series_backtest b
    JOIN _series_forecasts USING (date, spot_id, vehicle_type)
)
SELECT
    spot_id, vehicle_type, time_idx, date, y_true,
    y_hat + y_std * z[1] AS y_q10,
    y_hat + y_std * z[2] AS y_q25,
    y_hat + y_std * z[3] AS y_q50,
    y_hat + y_std * z[4] AS y_q75,
    y_hat + y_std * z[5] AS y_q90
FROM replayed
