-- The stream ends with the batch summary.
-- uses: daily_summary
SELECT * FROM daily_summary
