-- The daily panel with each spot's region.
-- uses: daily_panel, spot_directory
SELECT p.*, region_code FROM daily_panel p LEFT JOIN spot_directory USING (spot_id)
