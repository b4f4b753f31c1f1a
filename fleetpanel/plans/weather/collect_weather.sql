-- One collected observation per station and day.
-- uses: _newest_observations
SELECT * EXCLUDE (response_id) FROM _newest_observations
