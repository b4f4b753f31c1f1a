-- Arrivals minus departures of the stays that meet the period.
-- uses: presence_intervals, extract_period
WITH clipped AS (
    SELECT
        spot_id, vehicle_type,
        greatest(i.start_date, p.start_date) AS arrives,
        least(i.end_date, p.end_date) + 1 AS leaves
    FROM presence_intervals i
    JOIN extract_period p ON i.start_date <= p.end_date AND i.end_date >= p.start_date
)
SELECT date, spot_id, vehicle_type, sum(change)::BIGINT AS net_change
FROM (SELECT *, unnest([arrives, leaves]) AS date, unnest([1, -1]) AS change FROM clipped)
GROUP BY ALL
