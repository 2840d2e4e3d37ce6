-- The key checks of every bronze table.
WITH per_key AS (
    SELECT 'accounts' AS bronze_table, account_id IS NULL AS is_null,
        count(*) AS n, count(DISTINCT t) AS n_different
    FROM bronze_accounts t GROUP BY account_id
    UNION ALL
    SELECT 'subscriptions' AS bronze_table, account_id IS NULL OR line_no IS NULL AS is_null,
        count(*) AS n, count(DISTINCT t) AS n_different
    FROM bronze_subscriptions t GROUP BY account_id, line_no
    UNION ALL
    SELECT 'payments' AS bronze_table, payment_id IS NULL AS is_null,
        count(*) AS n, count(DISTINCT t) AS n_different
    FROM bronze_payments t GROUP BY payment_id
)
SELECT bronze_table,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(n) FILTER (is_null), 0) AS BIGINT) AS n_null_keys,
    CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_duplicates,
    CAST(coalesce(sum(n - n_different), 0) AS BIGINT) AS n_exact_repeats,
    count(*) FILTER (n_different > 1 AND NOT is_null) AS n_conflicting_keys,
    n_null_keys = 0 AND n_duplicates = 0 AS passed
FROM (VALUES ('accounts'), ('subscriptions'), ('payments')) tables(bronze_table)
LEFT JOIN per_key USING (bronze_table)
GROUP BY bronze_table
