-- The size of the training set.
-- uses: training_rows
SELECT
    min(date) AS first_date,
    max(date) AS last_date,
    coalesce(max(time_idx) + 1, 0)::INT AS n_days,
    count(DISTINCT (spot_id, vehicle_type)) AS n_series,
    count(*) AS n_rows
FROM training_rows
