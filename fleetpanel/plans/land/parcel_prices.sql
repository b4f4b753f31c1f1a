-- The first price in the newest usable response per parcel and year.
-- DuckDB has no XML parser. A body counts as well-formed here if it ends by closing its root,
-- which is how the service's whole answers differ from its cut-off ones.
SELECT
    pnu, price_year, response_id,
    try_cast(
        regexp_extract(regexp_extract(body, '<pblntfPclnd>([^<]*)<', 1), '^\s*([0-9]{1,18})\s*$', 1) AS BIGINT
    ) AS price
FROM price_responses
WHERE http_status = 200 AND body LIKE '%<response>%</response>'
QUALIFY row_number() OVER (PARTITION BY pnu, price_year ORDER BY fetched_at DESC, response_id DESC) = 1
