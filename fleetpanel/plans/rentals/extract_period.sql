-- The period that the well-named extracts span.
WITH months AS (
    SELECT DISTINCT make_date(substr(source_file, 9, 4)::INT, substr(source_file, 13, 2)::INT, 1) AS month
    FROM rentals
    WHERE regexp_full_match(source_file, 'revenue_[0-9]{4}(0[1-9]|1[0-2])[.]csv')
        AND source_file NOT LIKE 'revenue_0000%'
)
SELECT
    min(month) + 5 AS start_date,
    last_day(max(month)) AS end_date,
    coalesce(last_day(max(month)) - min(month) - 4, 0)::INT AS n_days,
    count(*)::INT AS n_files,
    coalesce(date_diff('month', min(month), max(month)) + 1 - count(*), 0)::INT AS n_missing_months
FROM months
