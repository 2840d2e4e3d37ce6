-- The inserts, updates and deletes from each stock extract to the next.
WITH daily AS (
    SELECT * FROM stock_extracts
    WHERE depot_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY depot_id, product_id, extract_date ORDER BY arrived_at DESC, record_id DESC) = 1
), calendar AS (
    SELECT extract_date, row_number() OVER by_day AS day_no, lead(extract_date) OVER by_day AS day_after
    FROM (SELECT DISTINCT extract_date FROM stock_extracts)
    WINDOW by_day AS (ORDER BY extract_date)
), earlier AS (
    SELECT * REPLACE (day_after AS extract_date) FROM daily JOIN calendar USING (extract_date)
    WHERE day_after IS NOT NULL
), later AS (
    SELECT * FROM daily JOIN calendar USING (extract_date) WHERE day_no > 1
)
SELECT extract_date, depot_id, product_id,
    CASE WHEN o.record_id IS NULL THEN 'insert' WHEN n.record_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.bin_code AS old_bin_code, o.on_hand AS old_on_hand, o.unit_cost AS old_unit_cost,
    n.bin_code AS new_bin_code, n.on_hand AS new_on_hand, n.unit_cost AS new_unit_cost
FROM earlier o FULL JOIN later n USING (extract_date, depot_id, product_id)
WHERE change_type <> 'update'
    OR (o.bin_code, o.on_hand, o.unit_cost) IS DISTINCT FROM (n.bin_code, n.on_hand, n.unit_cost)
