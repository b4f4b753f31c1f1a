-- How often each parcel is listed for each site.
-- uses: _site_listings
SELECT response_id, lat, lon, pnu, count(*) AS n_listed
FROM (SELECT *, unnest(listed) AS pnu FROM _site_listings)
GROUP BY ALL
