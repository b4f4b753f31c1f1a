-- One row per archived station-day, with its score and the previous day's rain.
WITH days AS (
    SELECT
        region_code,
        obs_date AS date,
        avg(DISTINCT t) FILTER (isfinite(t)) AS t,
        avg(DISTINCT rh) FILTER (isfinite(rh)) AS rh,
        avg(DISTINCT p) FILTER (isfinite(p)) AS p,
        avg(DISTINCT w) FILTER (isfinite(w)) AS w,
        avg(DISTINCT s) FILTER (isfinite(s)) AS s
    FROM station_weather
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN t + rh + p + w + s IS NOT NULL THEN least(1, greatest(0,
        0.05 * exp(-(t - 20) * (t - 20) / 50)
        + 0.45 * greatest(0, 1 - rh / 100)
        + 0.1 * (1 - tanh(p / 10))
        + 0.1 * greatest(0, 1 - w / 20)
        + 0.3 * least(1, s / 12)
    )) END AS weather_score,
    (SELECT e.p FROM days e WHERE e.region_code = days.region_code AND e.date = days.date - 1) AS rain_mm_lag1
FROM days
