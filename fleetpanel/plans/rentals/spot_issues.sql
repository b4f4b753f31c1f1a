-- Null ids, ids with differing rows, and spots without a known region.
-- uses: spot_directory
SELECT 'null_id' AS issue, NULL::BIGINT AS spot_id, NULL::VARCHAR AS region_name, count(*) AS n_records
FROM spots
WHERE spots.spot_id IS NULL
HAVING count(*) > 0
UNION ALL
SELECT 'conflicting_rows', spot_id, region_name, n_records
FROM spot_directory
WHERE spot_id IN (SELECT spot_id FROM (SELECT DISTINCT * FROM spots) GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'unknown_region', spot_id, region_name, n_records
FROM spot_directory
WHERE region_code IS NULL
