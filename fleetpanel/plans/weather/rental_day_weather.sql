-- The weather of each region-day with a rental.
-- uses: daily_summary, spot_directory, weather_scores
WITH rented AS (
    SELECT region_code, date, sum(total_rev) AS total_rev
    FROM daily_summary
    JOIN spot_directory USING (spot_id)
    WHERE region_code IS NOT NULL
    GROUP BY ALL
)
SELECT region_code, date, total_rev, t, rh, p, w, s, weather_score, known.date IS NOT NULL AS has_data
FROM rented
LEFT JOIN weather_scores known USING (region_code, date)
