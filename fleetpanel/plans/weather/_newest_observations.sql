-- The measures in each station-day's newest usable response.
WITH items AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.response.body.items.item[0]') END AS item
    FROM weather_responses
    WHERE http_status = 200
),
newest AS (
    SELECT region_code, obs_date AS date, response_id, item
    FROM items
    WHERE json_type(item) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY region_code, obs_date ORDER BY fetched_at DESC, response_id DESC) = 1
),
fields AS (
    SELECT *, trim(json_extract_string(item, '$.' || field), ' ') AS text
    FROM (SELECT *, unnest(['avgTa', 'avgRhm', 'sumRn', 'avgWs', 'ssDur']) AS field FROM newest)
),
numbers AS (
    SELECT *, CASE
        WHEN field = 'avgWs' AND coalesce(text, '') = '' THEN 2
        WHEN text IS NULL OR (field = 'sumRn' AND text = '') THEN 0
        WHEN json_type(item, '$.' || field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN text::DOUBLE
    END AS number
    FROM fields
)
SELECT
    region_code, date, response_id,
    max(number) FILTER (field = 'avgTa') AS t,
    max(number) FILTER (field = 'avgRhm') AS rh,
    max(number) FILTER (field = 'sumRn') AS p,
    max(number) FILTER (field = 'avgWs') AS w,
    max(number) FILTER (field = 'ssDur') AS s
FROM numbers
GROUP BY ALL
