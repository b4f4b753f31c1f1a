-- The panel's rows with the fold and role that they serve.
-- uses: daily_panel, extract_period
WITH folds AS (
    SELECT fold, end_date - (n_days // 4) * (4 - fold) AS last_train, end_date - (n_days // 4) * (3 - fold) AS last_validation
    FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM extract_period)
)
SELECT fold, CASE WHEN date <= last_train THEN 'train' ELSE 'validation' END AS role, p.*
FROM daily_panel p
JOIN folds ON date <= last_validation
