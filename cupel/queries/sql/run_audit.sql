-- The rows that each day's run inserted and changed in each silver table.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), row_events(silver_table, run_date, is_change) AS (
    SELECT 'accounts', start_date, false FROM dated
    UNION ALL SELECT 'accounts', end_date, true FROM dated WHERE end_date IS NOT NULL
    UNION ALL SELECT 'subscriptions', CAST(created_date AT TIME ZONE 'UTC' AS DATE), false FROM silver_subscriptions
    UNION ALL SELECT 'subscriptions', CAST(updated_date AT TIME ZONE 'UTC' AS DATE), true FROM silver_subscriptions
        WHERE updated_date > created_date
    UNION ALL SELECT 'payments', CAST(start_date AT TIME ZONE 'UTC' AS DATE), false FROM silver_payments
), daily AS (
    SELECT silver_table, run_date,
        count(*) FILTER (NOT is_change) AS n_inserted, count(*) FILTER (is_change) AS n_changed
    FROM row_events
    GROUP BY ALL
)
SELECT *, CAST(sum(n_inserted) OVER (PARTITION BY silver_table ORDER BY run_date) AS BIGINT) AS n_rows_after
FROM daily
