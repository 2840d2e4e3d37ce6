-- Every stock key's newest row.
SELECT depot_id, product_id, bin_code, on_hand, unit_cost, record_id,
    min(extract_date) OVER (PARTITION BY depot_id, product_id) AS first_seen, extract_date AS last_seen
FROM stock_extracts
WHERE depot_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY depot_id, product_id ORDER BY extract_date DESC, arrived_at DESC, record_id DESC) = 1
