-- Lines, surplus copies, late lines and money per extract and outcome.
-- uses: _judged_lines
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY rental_start, rental_end, total_revenue, vehicle_id, spot_id,
                vehicle_type, is_business, insurance_fee, coupon_name
            ORDER BY source_file
        ) AS copy_number,
        regexp_full_match(source_file, 'revenue_[0-9]{4}(0[1-9]|1[0-2])[.]csv')
            AND strftime(rental_start, '%Y%m') < substr(source_file, 9, 6) AS is_late
    FROM _judged_lines
)
SELECT
    source_file,
    outcome,
    count(*) AS n_rows,
    count(*) FILTER (copy_number > 1) AS n_repeats,
    count(*) FILTER (is_late) AS n_late,
    coalesce(sum(amount), 0) AS billed
FROM numbered
GROUP BY ALL
