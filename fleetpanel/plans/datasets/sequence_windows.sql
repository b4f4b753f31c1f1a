-- The gap-filled target with the 60 days before each day.
-- uses: daily_panel
WITH filled AS (
    SELECT
        date, spot_id, vehicle_type, inventory_est,
        coalesce(
            arg_max(rev_per_vehicle, date) FILTER (rev_per_vehicle > 0) OVER (PARTITION BY spot_id, vehicle_type ORDER BY date),
            arg_min(rev_per_vehicle, date) FILTER (rev_per_vehicle > 0) OVER (PARTITION BY spot_id, vehicle_type)
        ) AS y_filled
    FROM daily_panel
)
SELECT
    date, spot_id, vehicle_type, y_filled,
    list(y_filled) OVER earlier AS y_seq,
    list(inventory_est) OVER earlier AS inventory_seq
FROM filled
WHERE y_filled IS NOT NULL
WINDOW earlier AS (PARTITION BY spot_id, vehicle_type ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 60
