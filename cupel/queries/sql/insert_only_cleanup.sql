-- The surplus rows of the silver payments.
WITH packed AS (
    SELECT *, struct_pack(payment_id, account_id, paid_at, amount, currency, pay_channel, memo) AS business
    FROM silver_payments
)
SELECT * EXCLUDE (business),
    if(business IS NOT DISTINCT FROM first_value(business) OVER rivals, 'repeat', 'conflict') AS reason
FROM packed
WINDOW rivals AS (
    PARTITION BY payment_id, if(payment_id IS NULL, business, NULL)
    ORDER BY start_date, account_id NULLS FIRST, paid_at NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
        pay_channel NULLS FIRST, memo NULLS FIRST, jobrunid)
QUALIFY row_number() OVER rivals > 1
