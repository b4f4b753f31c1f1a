-- The extent of each fold's roles.
-- uses: _fold_rows
SELECT
    fold, role,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS n_rows,
    count(*) FILTER (rev_per_vehicle > 0) AS n_earning,
    sum(total_rev) AS total_rev
FROM _fold_rows
GROUP BY ALL
