-- The standing calendar model on the period and the 20 days after it.
-- uses: extract_period
WITH listed AS (
    SELECT date, date - (row_number() OVER (ORDER BY date))::INT AS block
    FROM (SELECT DISTINCT holiday_date AS date FROM holidays)
),
runs AS (SELECT date, count(*) OVER (PARTITION BY block) AS n FROM listed),
days AS (
    SELECT unnest(generate_series(start_date, end_date + 20, INTERVAL 1 DAY))::DATE AS date FROM extract_period
)
SELECT
    date,
    coalesce(n, 0)::INT AS holiday_run,
    ([0.930774, 0.879771, 0.868360, 0.876122, 0.961106, 1.250882, 1.232985][isodow(date)])::DOUBLE AS weekday_factor,
    (CASE WHEN n >= 3 THEN 1.5 WHEN n >= 1 THEN 1.3 ELSE 1 END)::DOUBLE AS holiday_factor,
    exp(
        10.788757745111797
        + 1.0211359015678163 * ln(weekday_factor)
        + 0.8709493703867706 * ln(holiday_factor)
        - 2.5627887775938483 * ln(weekday_factor) * ln(holiday_factor)
    ) AS base_factor
FROM days
LEFT JOIN runs USING (date)
