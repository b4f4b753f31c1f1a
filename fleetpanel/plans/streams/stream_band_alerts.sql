-- The days outside their band, once all lines have arrived.
-- uses: quantile_bands
SELECT
    date, spot_id, vehicle_type, y_true AS actual, y_q10, y_q90,
    CASE WHEN y_true < y_q10 THEN 'low' ELSE 'high' END AS direction
FROM quantile_bands
WHERE y_true < y_q10 OR y_true > y_q90
