-- The outcome of each distinct batch payment in a strict insert-only load.
WITH judged AS (
    SELECT *, CASE
        WHEN payment_id IS NULL THEN 'null_key'
        WHEN EXISTS (FROM silver_payments t WHERE t.payment_id = b.payment_id
            AND (t.account_id, t.paid_at, t.amount, t.currency, t.pay_channel, t.memo)
                IS NOT DISTINCT FROM (b.account_id, b.paid_at, b.amount, b.currency, b.pay_channel, b.memo))
            THEN 'loaded'
        WHEN EXISTS (FROM silver_payments t WHERE t.payment_id = b.payment_id) THEN 'amended'
        WHEN count(*) OVER (PARTITION BY payment_id) > 1 THEN 'conflict'
        ELSE 'appended' END AS outcome
    FROM (SELECT DISTINCT * FROM bronze_payments) b
)
SELECT *,
    if(outcome = 'appended', TIMESTAMPTZ '2024-06-01 00:00:00+00', NULL) AS start_date,
    if(outcome = 'appended', 20240601, NULL) AS jobrunid
FROM judged
