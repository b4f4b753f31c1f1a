-- Mean age and tariff of the vehicles present.
-- uses: daily_panel, _lot_days, _vehicle_register
SELECT
    date, spot_id, vehicle_type, inventory_est,
    avg((date - registered_on) / 365.25::DOUBLE) AS avg_vehicle_age_inv,
    avg(standard_rate) AS avg_standard_rate_inv
FROM daily_panel
JOIN _lot_days USING (date, spot_id, vehicle_type)
LEFT JOIN _vehicle_register USING (vehicle_id)
GROUP BY ALL
