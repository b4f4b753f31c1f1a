-- The archive with the collected observations merged in.
-- uses: weather_scores, collect_weather
SELECT *, 'updated' AS merge_action FROM collect_weather SEMI JOIN weather_scores USING (region_code, date)
UNION ALL
SELECT *, 'inserted' FROM collect_weather ANTI JOIN weather_scores USING (region_code, date)
UNION ALL
SELECT region_code, date, t, rh, p, w, s, 'kept' FROM weather_scores ANTI JOIN collect_weather USING (region_code, date)
