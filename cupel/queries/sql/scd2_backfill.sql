-- The complete stock history, with deletions and returns.
WITH daily AS (
    SELECT * FROM stock_extracts
    WHERE depot_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY depot_id, product_id, extract_date ORDER BY arrived_at DESC, record_id DESC) = 1
), calendar AS (
    SELECT extract_date, row_number() OVER by_day AS day_no, lead(extract_date) OVER by_day AS day_after
    FROM (SELECT DISTINCT extract_date FROM stock_extracts)
    WINDOW by_day AS (ORDER BY extract_date)
), islands AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY depot_id, product_id, bin_code, on_hand, unit_cost ORDER BY extract_date) AS island
    FROM daily JOIN calendar USING (extract_date)
)
SELECT depot_id, product_id, bin_code, on_hand, unit_cost,
    min(extract_date) AS start_date,
    arg_max_null(day_after, extract_date) AS end_date,
    if(end_date IS NULL, 1, 0) AS iscurrent
FROM islands
GROUP BY depot_id, product_id, bin_code, on_hand, unit_cost, island
