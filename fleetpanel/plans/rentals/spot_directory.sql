-- The first address of each spot, with the weather station of its region.
WITH stations (region_name, region_code) AS (
    VALUES
        ('서울특별시', 108), ('부산광역시', 159), ('대구광역시', 143), ('인천광역시', 112),
        ('광주광역시', 156), ('대전광역시', 133), ('울산광역시', 152), ('세종특별자치시', 239),
        ('경기도', 119), ('강원특별자치도', 101), ('제주특별자치도', 184), ('전라도', 146),
        ('충청도', 131), ('경상도', 143)
)
SELECT
    spot_id, region_name, district, lat, lon, region_code,
    count(*) OVER (PARTITION BY spot_id) AS n_records
FROM spots
LEFT JOIN stations USING (region_name)
WHERE spot_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY spot_id
    ORDER BY region_name NULLS LAST, district NULLS LAST, lat NULLS LAST, lon NULLS LAST
) = 1
