-- The bulletins' errors against the archive, per measure and days ahead.
-- uses: _announced_weather, weather_scores
WITH errors AS (
    SELECT
        CAST(date - CAST(issued_at AS DATE) AS INTEGER) AS lead_days,
        unnest(['t', 'rh', 'p', 'w', 's']) AS measure,
        unnest([a.t - o.t, a.rh - o.rh, a.p - o.p, a.w - o.w, a.s - o.s]) AS miss
    FROM _announced_weather a JOIN weather_scores o USING (region_code, date)
)
SELECT measure, lead_days, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
