-- The stream ends with the batch stays.
-- uses: presence_intervals
SELECT * EXCLUDE (n_rentals) FROM presence_intervals
