-- The mean 2023 price over each site's listings.
-- uses: _site_listings, parcel_prices
WITH priced AS (
    SELECT l.response_id, count(price) AS n_priced, avg(price) AS land_price
    FROM (SELECT response_id, unnest(listed) AS pnu FROM _site_listings) l
    JOIN parcel_prices p ON p.pnu = l.pnu AND price_year = 2023
    GROUP BY ALL
)
SELECT response_id, lat, lon, len(listed) AS n_listed, coalesce(n_priced, 0) AS n_priced, land_price
FROM _site_listings
LEFT JOIN priced USING (response_id)
