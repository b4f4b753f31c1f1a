-- Inventory on the latest day up to the planning date.
-- uses: daily_panel
SELECT
    spot_id, vehicle_type,
    date AS as_of,
    inventory_est AS n_vehicles,
    inventory_est / nullif(sum(inventory_est) OVER (PARTITION BY vehicle_type), 0) AS type_share
FROM daily_panel
WHERE date = (SELECT max(date) FROM daily_panel WHERE date <= DATE '2024-12-31')
