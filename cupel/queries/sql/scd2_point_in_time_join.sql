-- Every payment with the account version in force on its day.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), facts AS (
    SELECT *, CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS paid_on FROM silver_payments
), chosen AS (
    SELECT f.account_id, paid_on, start_date AS version_start, tier
    FROM (SELECT DISTINCT account_id, paid_on FROM facts) f
    JOIN dated v ON v.account_id = f.account_id AND start_date <= paid_on AND (end_date IS NULL OR end_date > paid_on)
    QUALIFY row_number() OVER (PARTITION BY f.account_id, paid_on ORDER BY start_date DESC, tier NULLS LAST) = 1
)
SELECT payment_id, account_id, paid_at, amount, version_start, tier
FROM facts LEFT JOIN chosen USING (account_id, paid_on)
