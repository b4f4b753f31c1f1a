-- Revenue per day on the lot, by type and age.
-- uses: _lot_days, _rental_days, _vehicle_register
WITH earned AS (
    SELECT date, spot_id, vehicle_type, vehicle_id, sum(daily_rev) AS revenue FROM _rental_days GROUP BY ALL
)
SELECT
    vehicle_type,
    floor((date - registered_on) / 365.25::DOUBLE)::INT AS age_years,
    count(DISTINCT vehicle_id) AS n_vehicles,
    count(*) AS vehicle_days,
    coalesce(sum(revenue), 0) AS total_rev,
    coalesce(sum(revenue), 0) / count(*) AS rev_per_vehicle
FROM _lot_days
JOIN _vehicle_register USING (vehicle_id)
LEFT JOIN earned USING (date, spot_id, vehicle_type, vehicle_id)
WHERE date >= registered_on
GROUP BY ALL
