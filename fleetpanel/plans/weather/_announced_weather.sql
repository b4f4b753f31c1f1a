-- One row per station, bulletin and day; each measure averages its distinct finite values.
SELECT
    region_code,
    issued_at,
    forecast_date AS date,
    avg(DISTINCT t) FILTER (isfinite(t)) AS t,
    avg(DISTINCT rh) FILTER (isfinite(rh)) AS rh,
    avg(DISTINCT p) FILTER (isfinite(p)) AS p,
    avg(DISTINCT w) FILTER (isfinite(w)) AS w,
    avg(DISTINCT s) FILTER (isfinite(s)) AS s
FROM weather_forecasts
GROUP BY ALL
