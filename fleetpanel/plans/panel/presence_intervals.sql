-- Padded rentals, merged where they share a day.
-- uses: clean_rentals
WITH padded AS (
    SELECT DISTINCT vehicle_id, spot_id, vehicle_type, rental_start - 15 AS arrives, rental_end + 15 AS leaves
    FROM clean_rentals
    WHERE vehicle_id IS NOT NULL
),
reached AS (
    SELECT *, max(leaves) OVER (
        PARTITION BY vehicle_id, spot_id, vehicle_type ORDER BY arrives, leaves
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM padded
),
grouped AS (
    SELECT *, max(arrives) FILTER (reach IS NULL OR arrives > reach) OVER (
        PARTITION BY vehicle_id, spot_id, vehicle_type ORDER BY arrives, leaves
    ) AS start_date
    FROM reached
)
SELECT vehicle_id, spot_id, vehicle_type, start_date, max(leaves) AS end_date, count(*) AS n_rentals
FROM grouped
GROUP BY ALL
