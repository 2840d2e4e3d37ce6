-- Every depot's daily extract size against the trend of its earlier days.
WITH calendar AS (
    SELECT extract_date, row_number() OVER by_day AS day_no
    FROM (SELECT DISTINCT extract_date FROM stock_extracts)
    WINDOW by_day AS (ORDER BY extract_date)
), sent AS (
    SELECT depot_id, extract_date, count(DISTINCT product_id) AS n_sent FROM stock_extracts GROUP BY ALL
), grid AS (
    SELECT depot_id, unnest((SELECT list(extract_date) FROM calendar)) AS extract_date
    FROM (SELECT DISTINCT depot_id FROM sent WHERE depot_id IS NOT NULL)
), series AS (
    SELECT depot_id, extract_date, day_no, coalesce(n_sent, 0) AS n_keys,
        extract_date - min(extract_date) OVER () AS x
    FROM grid JOIN calendar USING (extract_date) LEFT JOIN sent USING (depot_id, extract_date)
)
SELECT depot_id, extract_date, n_keys,
    greatest(regr_intercept(n_keys, x) OVER earlier + regr_slope(n_keys, x) OVER earlier * x, 1) AS expected_keys,
    0.7 * expected_keys - n_keys > 0.001 AS too_small
FROM series
WINDOW earlier AS (PARTITION BY depot_id ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY day_no > 3
