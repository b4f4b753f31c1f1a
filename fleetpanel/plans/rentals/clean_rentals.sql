-- The accepted lines, typed and prorated.
-- uses: _judged_lines, _type_translations
SELECT
    source_file,
    vehicle_id,
    spot_id,
    coalesce(t.vehicle_type, l.vehicle_type) AS vehicle_type,
    l.rental_start::DATE AS rental_start,
    l.rental_end::DATE AS rental_end,
    amount AS total_revenue,
    coalesce(coupon_name <> '', FALSE) AS coupon_flag,
    (l.rental_end::DATE - l.rental_start::DATE + 1)::INT AS rental_days,
    amount / rental_days AS daily_rev
FROM _judged_lines l
LEFT JOIN _type_translations t ON t.raw_label = l.vehicle_type
WHERE outcome = 'accepted'
