-- The parcels in each spot's box, by a plain range join.
-- uses: spot_directory
SELECT spot_id, pnu, p.lat, p.lon
FROM spot_directory s
JOIN parcels p
    ON p.lat BETWEEN s.lat - 0.001::DOUBLE AND s.lat + 0.001::DOUBLE
    AND p.lon BETWEEN s.lon - 0.001::DOUBLE AND s.lon + 0.001::DOUBLE
WHERE isfinite(s.lat) AND isfinite(s.lon)
