-- History and horizon arrays for every origin, gathered by range joins.
-- uses: training_rows, daily_panel, calendar_days, lag_features
WITH bounds AS (
    SELECT spot_id, vehicle_type, min(date) AS first_date, max(date) FILTER (split = 'train') AS last_train
    FROM training_rows
    GROUP BY ALL
),
origins AS (
    SELECT
        spot_id, vehicle_type, date AS origin, roll_mean_7, utilization_7,
        CASE
            WHEN date <= last_train - 20 THEN 'train'
            WHEN date = (SELECT max(date) - 20 FROM training_rows) THEN 'validation'
        END AS split
    FROM lag_features
    JOIN bounds USING (spot_id, vehicle_type)
    WHERE date >= first_date + 59
),
days AS (
    SELECT date, spot_id, vehicle_type, t.rev_per_vehicle AS y, p.inventory_est, offday_run
    FROM daily_panel p
    JOIN calendar_days USING (date)
    LEFT JOIN training_rows t USING (date, spot_id, vehicle_type)
)
SELECT
    spot_id, vehicle_type, origin, split,
    list(y ORDER BY date) FILTER (date <= origin) AS y_history,
    list(y ORDER BY date) FILTER (date > origin) AS y_future,
    list(inventory_est ORDER BY date) FILTER (date > origin) AS inventory_future,
    list(offday_run ORDER BY date) FILTER (date > origin) AS offday_run_future,
    roll_mean_7, utilization_7
FROM (SELECT *, origin + unnest(range(-59, 21))::INT AS date FROM origins WHERE split IS NOT NULL)
JOIN days USING (date, spot_id, vehicle_type)
GROUP BY ALL
