-- The stock table that one upsert per day would have left.
WITH RECURSIVE daily AS (
    SELECT * FROM stock_extracts
    WHERE depot_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY depot_id, product_id, extract_date ORDER BY arrived_at DESC, record_id DESC) = 1
), steps AS (
    SELECT depot_id, product_id, struct_pack(bin_code, on_hand, unit_cost, extract_date) AS state,
        row_number() OVER (PARTITION BY depot_id, product_id ORDER BY extract_date) AS step
    FROM daily
), replayed AS (
    SELECT *, state.extract_date AS created FROM steps WHERE step = 1
    UNION ALL
    SELECT b.depot_id, b.product_id,
        if(t.state.bin_code <> b.state.bin_code OR t.state.on_hand <> b.state.on_hand
            OR t.state.unit_cost <> b.state.unit_cost, b.state, t.state),
        b.step, t.created
    FROM replayed t JOIN steps b ON t.depot_id = b.depot_id AND t.product_id = b.product_id AND t.step + 1 = b.step
)
SELECT depot_id, product_id, state.bin_code AS bin_code, state.on_hand AS on_hand, state.unit_cost AS unit_cost,
    CAST(created AS TIMESTAMP) AT TIME ZONE 'UTC' AS created_date,
    CAST(state.extract_date AS TIMESTAMP) AT TIME ZONE 'UTC' AS updated_date,
    CAST(strftime(created, '%Y%m%d') AS INTEGER) AS jobrunid
FROM replayed
QUALIFY step = max(step) OVER (PARTITION BY depot_id, product_id)
