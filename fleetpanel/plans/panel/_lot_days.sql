-- Each vehicle on each day of the period on which it stands in a series.
-- uses: presence_intervals, _period_days
SELECT date, spot_id, vehicle_type, vehicle_id
FROM presence_intervals
JOIN _period_days ON date BETWEEN start_date AND end_date
