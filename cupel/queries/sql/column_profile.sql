-- Nulls, distinct values, skew and text length of every bronze column.
WITH frequencies(bronze_table, column_name, is_null, n, n_chars) AS (
    SELECT 'accounts', 'account_id', account_id IS NULL, count(*), NULL
        FROM bronze_accounts GROUP BY account_id
    UNION ALL SELECT 'accounts', 'account_name', account_name IS NULL, count(*), length(account_name)
        FROM bronze_accounts GROUP BY account_name
    UNION ALL SELECT 'accounts', 'tier', tier IS NULL, count(*), length(tier)
        FROM bronze_accounts GROUP BY tier
    UNION ALL SELECT 'accounts', 'country', country IS NULL, count(*), length(country)
        FROM bronze_accounts GROUP BY country
    UNION ALL SELECT 'accounts', 'address', address IS NULL, count(*), length(address)
        FROM bronze_accounts GROUP BY address
    UNION ALL SELECT 'accounts', 'credit_limit', credit_limit IS NULL, count(*), NULL
        FROM bronze_accounts GROUP BY credit_limit
    UNION ALL SELECT 'accounts', 'opened_on', opened_on IS NULL, count(*), NULL
        FROM bronze_accounts GROUP BY opened_on
    UNION ALL SELECT 'subscriptions', 'account_id', account_id IS NULL, count(*), NULL
        FROM bronze_subscriptions GROUP BY account_id
    UNION ALL SELECT 'subscriptions', 'line_no', line_no IS NULL, count(*), NULL
        FROM bronze_subscriptions GROUP BY line_no
    UNION ALL SELECT 'subscriptions', 'plan_code', plan_code IS NULL, count(*), length(plan_code)
        FROM bronze_subscriptions GROUP BY plan_code
    UNION ALL SELECT 'subscriptions', 'seats', seats IS NULL, count(*), NULL
        FROM bronze_subscriptions GROUP BY seats
    UNION ALL SELECT 'subscriptions', 'monthly_fee', monthly_fee IS NULL, count(*), NULL
        FROM bronze_subscriptions GROUP BY monthly_fee
    UNION ALL SELECT 'subscriptions', 'auto_renew', auto_renew IS NULL, count(*), NULL
        FROM bronze_subscriptions GROUP BY auto_renew
    UNION ALL SELECT 'subscriptions', 'renews_on', renews_on IS NULL, count(*), NULL
        FROM bronze_subscriptions GROUP BY renews_on
    UNION ALL SELECT 'payments', 'payment_id', payment_id IS NULL, count(*), NULL
        FROM bronze_payments GROUP BY payment_id
    UNION ALL SELECT 'payments', 'account_id', account_id IS NULL, count(*), NULL
        FROM bronze_payments GROUP BY account_id
    UNION ALL SELECT 'payments', 'paid_at', paid_at IS NULL, count(*), NULL
        FROM bronze_payments GROUP BY paid_at
    UNION ALL SELECT 'payments', 'amount', amount IS NULL, count(*), NULL
        FROM bronze_payments GROUP BY amount
    UNION ALL SELECT 'payments', 'currency', currency IS NULL, count(*), length(currency)
        FROM bronze_payments GROUP BY currency
    UNION ALL SELECT 'payments', 'pay_channel', pay_channel IS NULL, count(*), length(pay_channel)
        FROM bronze_payments GROUP BY pay_channel
    UNION ALL SELECT 'payments', 'memo', memo IS NULL, count(*), length(memo)
        FROM bronze_payments GROUP BY memo
), all_columns AS (
    SELECT substr(table_name, 8) AS bronze_table, column_name
    FROM information_schema.columns
    WHERE table_name IN ('bronze_accounts', 'bronze_subscriptions', 'bronze_payments')
)
SELECT bronze_table, column_name,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
    coalesce(max(n) FILTER (is_null), 0) AS n_null,
    count(*) FILTER (NOT is_null) AS n_distinct,
    coalesce(max(n) FILTER (NOT is_null), 0) AS n_top,
    CAST(max(n_chars) AS INTEGER) AS max_length
FROM all_columns LEFT JOIN frequencies USING (bronze_table, column_name)
GROUP BY ALL
