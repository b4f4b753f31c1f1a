-- Mean revenue per vehicle by band of each weather factor.
-- uses: build_feature_store
WITH cells AS (
    SELECT is_offday, rev_per_vehicle, unnest(['p', 'rain_mm_lag1', 'rh']) AS factor, unnest([p, rain_mm_lag1, rh]) AS x
    FROM build_feature_store
),
counted AS (
    SELECT *, avg(rev_per_vehicle) OVER (PARTITION BY factor, is_offday) AS usual
    FROM cells
    WHERE x IS NOT NULL AND rev_per_vehicle IS NOT NULL
)
SELECT
    factor,
    (ceil(round(x, 6) / 10) * 10)::BIGINT AS band_top,
    is_offday,
    count(*) AS n_rows,
    avg(rev_per_vehicle) AS mean_rpv,
    avg(rev_per_vehicle) / nullif(any_value(usual), 0) AS lift
FROM counted
GROUP BY ALL
