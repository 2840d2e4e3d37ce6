-- The bronze rows that a CSV backup alters: exactly those with empty text.
SELECT 'accounts' AS bronze_table, count(*) AS n_rows,
    count(*) FILTER ('' IN (account_name, tier, country, address)) AS n_altered
FROM bronze_accounts
UNION ALL
SELECT 'subscriptions', count(*), count(*) FILTER (plan_code = '') FROM bronze_subscriptions
UNION ALL
SELECT 'payments', count(*), count(*) FILTER ('' IN (currency, pay_channel, memo)) FROM bronze_payments
