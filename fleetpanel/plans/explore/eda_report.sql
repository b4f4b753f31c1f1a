-- The cells of the four descriptive tables.
-- uses: build_feature_store, correlation_matrix
SELECT 'correlation' AS section, feature_a AS row_key, feature_b AS col_key, r AS value
FROM correlation_matrix
UNION ALL
SELECT 'weekly_trend', (date + 6 - dow)::VARCHAR, '', avg(rev_per_vehicle)
FROM build_feature_store
GROUP BY 2
UNION ALL
SELECT 'type_weekday', vehicle_type, dow::VARCHAR, avg(rev_per_vehicle)
FROM build_feature_store
WHERE rev_per_vehicle IS NOT NULL
GROUP BY 2, 3
UNION ALL
SELECT 'holiday', is_holiday::VARCHAR, '', avg(rev_per_vehicle)
FROM build_feature_store
GROUP BY 2
