-- Wanted station-days that neither the archive nor a usable response covers.
-- uses: _period_days, spot_directory, collect_weather
WITH stations AS (
    SELECT region_code FROM spot_directory WHERE region_code IS NOT NULL
    UNION
    SELECT region_code FROM weather_responses
),
missing AS (
    SELECT region_code, unnest((SELECT list(date) FROM _period_days)) AS date FROM stations
    EXCEPT
    SELECT region_code, obs_date FROM station_weather
    EXCEPT
    SELECT region_code, date FROM collect_weather
),
attempts AS (
    SELECT
        region_code,
        obs_date AS date,
        count(DISTINCT response_id) AS n,
        first(http_status ORDER BY fetched_at DESC, response_id DESC) AS last_status
    FROM weather_responses
    GROUP BY ALL
)
SELECT
    region_code,
    date,
    EXISTS (SELECT 1 FROM spot_directory d WHERE d.region_code = missing.region_code) AS in_use,
    coalesce(n, 0) AS n_attempts,
    last_status
FROM missing
LEFT JOIN attempts USING (region_code, date)
