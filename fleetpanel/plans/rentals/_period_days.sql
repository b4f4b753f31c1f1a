-- One row per day of the period.
-- uses: extract_period
SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
FROM extract_period
