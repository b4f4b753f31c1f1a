-- Each series' earning days against the span of all series.
-- uses: daily_panel
WITH counted AS (
    SELECT spot_id, vehicle_type, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
    FROM daily_panel
    WHERE date <= DATE '2024-12-31' AND rev_per_vehicle > 0
    GROUP BY ALL
)
SELECT *, n_days / span_days AS coverage, 5 * n_days >= 2 * span_days AS is_kept
FROM (SELECT *, (max(last_date) OVER () - min(first_date) OVER () + 1)::INT AS span_days FROM counted)
