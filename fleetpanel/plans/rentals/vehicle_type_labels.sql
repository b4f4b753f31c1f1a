-- The raw labels in use, with their translations and counts.
-- uses: _type_translations
WITH labels AS (
    SELECT vehicle_type AS raw_label FROM rentals UNION SELECT vehicle_type FROM vehicles
)
SELECT
    raw_label,
    coalesce(t.vehicle_type, raw_label) AS vehicle_type,
    t.vehicle_type IS NOT NULL AS is_mapped,
    (SELECT count(*) FROM rentals r WHERE r.vehicle_type = labels.raw_label) AS n_rentals,
    (SELECT count(*) FROM vehicles v WHERE v.vehicle_type = labels.raw_label) AS n_vehicle_rows
FROM labels
LEFT JOIN _type_translations t USING (raw_label)
WHERE raw_label IS NOT NULL
