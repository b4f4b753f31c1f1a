-- Last value, recent weekday median and overall mean per node.
-- uses: hierarchy_rollup, extract_period
WITH nodes AS (
    SELECT unique_id, level, max(ds) AS last_ds, arg_max(y, ds) AS y_naive, avg(y) AS hist_mean
    FROM hierarchy_rollup
    GROUP BY ALL
),
medians AS (
    SELECT unique_id, isodow(ds) AS dow, median(y) AS y_seasonal
    FROM hierarchy_rollup
    WHERE ds > (SELECT end_date - 60 FROM extract_period)
    GROUP BY ALL
)
SELECT n.unique_id, level, last_ds + h AS ds, h, y_naive, y_seasonal, hist_mean
FROM (SELECT *, unnest(range(1, 21))::INT AS h FROM nodes) n
JOIN medians m ON m.unique_id = n.unique_id AND dow = isodow(last_ds + h)
