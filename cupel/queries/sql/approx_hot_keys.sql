-- The accounts that hold at least 1% of the silver payments.
SELECT account_id, count(*) AS est_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM silver_payments
WHERE account_id IS NOT NULL
GROUP BY account_id
QUALIFY 100 * est_rows >= n_total
