WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS n_good, count(*) FILTER (toxic = 1) AS n_toxic
    FROM verdicts LEFT JOIN labels USING (doc_id)
    GROUP BY part, failed
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT kinds.*, filter_order, step::INTEGER AS step, filter_order[step] AS filter_name,
           contains(failed, filter_name) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM kinds, orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step, filter_name,
           sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
           sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
           sum(if(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
           sum(if(failed = filter_name, n, 0))::BIGINT AS unique_fails,
           sum(if(arrives AND fails, n_good, 0))::BIGINT AS good_lost,
           sum(if(arrives AND fails, n_toxic, 0))::BIGINT AS toxic_lost
    FROM steps
    GROUP BY ALL
)
SELECT * EXCLUDE (filter_name), (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley, filter_name
FROM counts
