-- The stock history in which every change opens a version.
WITH daily AS (
    SELECT * FROM stock_extracts
    WHERE depot_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY depot_id, product_id, extract_date ORDER BY arrived_at DESC, record_id DESC) = 1
), opening AS (
    SELECT * FROM daily
    QUALIFY (bin_code, on_hand, unit_cost) IS DISTINCT FROM
        lag((bin_code, on_hand, unit_cost)) OVER (PARTITION BY depot_id, product_id ORDER BY extract_date)
)
SELECT depot_id, product_id, bin_code, on_hand, unit_cost, extract_date AS start_date,
    lead(extract_date) OVER (PARTITION BY depot_id, product_id ORDER BY extract_date) AS end_date,
    if(end_date IS NULL, 1, 0) AS iscurrent
FROM opening
