-- The period's days; each looks up the nearest workdays and off-day around it.
-- uses: extract_period
WITH days AS (
    SELECT
        date,
        date <= end_date AS in_period,
        date IN (SELECT holiday_date FROM holidays) AS is_holiday,
        isodow(date) >= 6 AS is_weekend
    FROM (SELECT end_date, unnest(generate_series(start_date, end_date + 7, INTERVAL 1 DAY))::DATE AS date FROM extract_period)
),
flagged AS (SELECT *, is_holiday OR is_weekend AS is_offday FROM days),
placed AS (
    SELECT
        *,
        coalesce(max(date) FILTER (NOT is_offday) OVER (ORDER BY date), min(date) OVER () - 1) AS block_before,
        min(date) FILTER (NOT is_offday OR NOT in_period) OVER (ORDER BY date DESC) AS block_after,
        min(date) FILTER (is_offday) OVER (ORDER BY date DESC) AS next_offday
    FROM flagged
)
SELECT
    date,
    (isodow(date) - 1)::INT AS dow,
    weekofyear(date)::INT AS week,
    month(date)::INT AS month,
    quarter(date)::INT AS quarter,
    is_holiday, is_weekend, is_offday,
    (CASE WHEN is_offday THEN block_after - block_before - 1 ELSE 0 END)::INT AS offday_run,
    (next_offday - date)::INT AS day_to_offday
FROM placed
WHERE in_period
