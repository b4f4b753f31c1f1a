-- Takings per series and day with an active rental.
-- uses: _rental_days
SELECT
    date, spot_id, vehicle_type,
    coalesce(sum(daily_rev), 0) AS total_rev,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) FILTER (coupon_flag) AS coupon_count
FROM _rental_days
GROUP BY ALL
