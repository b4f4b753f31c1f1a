-- Each spot with its box's mean 2023 price and its district's residents.
-- uses: spot_directory, spot_parcels, parcel_prices
WITH land AS (
    SELECT spot_id, count(*) AS n_parcels, count(price) AS n_priced, avg(price) AS land_price
    FROM spot_parcels s
    LEFT JOIN parcel_prices p ON p.pnu = s.pnu AND price_year = 2023
    GROUP BY ALL
),
people AS (
    SELECT region_name, district, sum(residents)::BIGINT AS residents
    FROM (SELECT region_name, district, neighborhood, age_band, max(residents) AS residents FROM population GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    spot_id, region_name, district,
    coalesce(n_parcels, 0) AS n_parcels,
    coalesce(n_priced, 0) AS n_priced,
    land_price, residents
FROM spot_directory
LEFT JOIN land USING (spot_id)
LEFT JOIN people USING (region_name, district)
