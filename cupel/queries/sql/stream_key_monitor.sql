-- The key gate's report on every stock extract.
SELECT extract_date,
    count(*) AS n_rows,
    count(*) FILTER (depot_id IS NULL OR product_id IS NULL) AS n_null_keys,
    count(*) - count(DISTINCT (depot_id, product_id)) AS n_duplicates,
    count(*) FILTER (CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) > extract_date) AS n_late,
    n_null_keys = 0 AND n_duplicates = 0 AS passed
FROM stock_extracts
GROUP BY extract_date
