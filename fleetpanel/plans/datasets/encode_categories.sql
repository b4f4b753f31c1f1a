-- Category codes by the order of the training rows' texts, worked out in long form.
-- uses: training_rows, spot_directory, calendar_days
WITH texts AS (
    SELECT
        date, spot_id, vehicle_type, split,
        spot_id::VARCHAR AS code_spot_id,
        vehicle_type::VARCHAR AS code_vehicle_type,
        region_code::VARCHAR AS code_region_code,
        dow::VARCHAR AS code_dow,
        week::VARCHAR AS code_week,
        month::VARCHAR AS code_month,
        quarter::VARCHAR AS code_quarter,
        is_weekend::VARCHAR AS code_is_weekend,
        is_holiday::VARCHAR AS code_is_holiday
    FROM training_rows
    LEFT JOIN spot_directory USING (spot_id)
    JOIN calendar_days USING (date)
),
cells AS (SELECT * FROM texts UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('^code_')))),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY text) AS code
    FROM (SELECT DISTINCT name, text FROM cells WHERE split = 'train' AND text IS NOT NULL)
),
coded AS (
    SELECT date, spot_id, vehicle_type, split, name, coalesce(code, 0) AS code
    FROM cells
    LEFT JOIN codes USING (name, text)
)
SELECT * FROM coded PIVOT (first(code) FOR name IN (
    code_spot_id, code_vehicle_type, code_region_code, code_dow, code_week, code_month,
    code_quarter, code_is_weekend, code_is_holiday
))
