-- One record per plate.
SELECT vehicle_id, min(registered_on) AS registered_on, max(standard_rate) FILTER (isfinite(standard_rate)) AS standard_rate
FROM vehicles
GROUP BY ALL
