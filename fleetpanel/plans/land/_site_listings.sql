-- The parcel numbers in each site's newest usable response.
-- DuckDB has no XML parser. A body counts as well-formed here if it ends by closing its root,
-- which is how the service's whole answers differ from its cut-off ones.
SELECT response_id, lat, lon, regexp_extract_all(body, '<pnu>([^<]+)</pnu>', 1) AS listed
FROM parcel_responses
WHERE http_status = 200 AND body LIKE '%<collection>%</collection>'
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response_id DESC) = 1
