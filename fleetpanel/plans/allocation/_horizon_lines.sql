-- Each series' mean forecast over the 20 days after the cutoff, as a line in inventory.
-- uses: fit_series_model
SELECT spot_id, vehicle_type, slope, avg(intercept + dow_effect) AS base
FROM fit_series_model
JOIN range(20) days (n) ON dow = isodow(DATE '2025-01-01' + n::INT) - 1
GROUP BY ALL
