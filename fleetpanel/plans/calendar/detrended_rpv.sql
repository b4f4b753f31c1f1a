-- Daily revenue per vehicle by scope, divided by its straight-line trend.
-- uses: _regional_panel
WITH daily AS (
    SELECT scope, date, date - DATE '1970-01-01' AS day, sum(total_rev) / sum(inventory_est) AS y
    FROM (SELECT *, unnest(['all', region_code::VARCHAR]) AS scope FROM _regional_panel)
    WHERE scope IS NOT NULL
    GROUP BY ALL
    HAVING sum(inventory_est) > 0
),
lines AS (
    SELECT scope, avg(y) AS mean_y, avg(day) AS mean_day, CASE WHEN count(*) > 1 THEN regr_slope(y, day) ELSE 0 END AS slope
    FROM daily
    GROUP BY ALL
)
SELECT
    scope,
    date,
    y AS rev_per_vehicle,
    mean_y + slope * (day - mean_day) AS trend,
    CASE WHEN trend > 0 THEN y / trend * mean_y END AS detrended_rev_per_vehicle
FROM daily
JOIN lines USING (scope)
