-- Vehicle class labels and their English types. Hybrids take the type of their stem.
WITH stems (raw_label, vehicle_type) AS (
    VALUES
        ('경형', 'Microcar'), ('경차', 'Microcar'), ('소형', 'Subcompact'), ('준중형', 'Compact'),
        ('중형', 'Midsize'), ('준대형', 'Upper Midsize'), ('대형', 'Fullsize'),
        ('경형SUV', 'Micro SUV'), ('소형SUV', 'Subcompact SUV'), ('준중형SUV', 'Compact SUV'),
        ('중형SUV', 'Midsize SUV'), ('대형SUV', 'Fullsize SUV'), ('전기', 'Electric'),
        ('수입차', 'Imported'), ('수입', 'Imported'), ('수입차_1', 'Imported'),
        ('승합', 'Passenger Van'), ('소형트럭', 'Small Truck'), ('SUV, RV', 'SUV/RV')
)
SELECT * FROM stems
UNION ALL
SELECT raw_label || '_HEV', vehicle_type || ' HEV'
FROM stems
WHERE raw_label IN ('준중형', '중형', '준대형', '소형SUV', '준중형SUV', '중형SUV')
