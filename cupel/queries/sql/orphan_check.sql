-- The accounts that pending rows point to although they have no current version.
WITH children AS (
    SELECT 'payments' AS bronze_table, account_id FROM bronze_payments
    UNION ALL
    SELECT 'subscriptions', account_id FROM bronze_subscriptions
), counted AS (
    SELECT bronze_table, account_id, count(*) AS n_rows
    FROM children ANTI JOIN (SELECT account_id FROM silver_accounts WHERE iscurrent = 1) USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT bronze_table, account_id, CASE
    WHEN account_id IN (SELECT account_id FROM silver_accounts) THEN 'closed_only'
    WHEN account_id IN (SELECT account_id FROM bronze_accounts) THEN 'in_this_batch'
    ELSE 'unknown' END AS reason, n_rows
FROM counted
