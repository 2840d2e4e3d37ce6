-- What a default upsert would do with each distinct batch row.
WITH batch AS (
    SELECT DISTINCT * FROM bronze_subscriptions
), pending AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, line_no) AS n_pending
    FROM batch
    ANTI JOIN silver_subscriptions USING (account_id, line_no, plan_code, seats, monthly_fee, auto_renew, renews_on)
)
SELECT *, 'unchanged' AS outcome
FROM batch
SEMI JOIN silver_subscriptions USING (account_id, line_no, plan_code, seats, monthly_fee, auto_renew, renews_on)
UNION ALL
SELECT b.account_id, b.line_no, b.plan_code, b.seats, b.monthly_fee, b.auto_renew, b.renews_on, CASE
    WHEN b.account_id IS NULL OR b.line_no IS NULL THEN 'null_key'
    WHEN count(t.account_id) = 0 THEN 'new_key'
    WHEN max(b.n_pending) > 1 THEN 'conflict'
    WHEN bool_or(
        t.plan_code <> b.plan_code OR t.seats <> b.seats OR t.monthly_fee <> b.monthly_fee
        OR t.auto_renew <> b.auto_renew OR t.renews_on <> b.renews_on) THEN 'changed'
    WHEN bool_or(
        (t.plan_code IS NULL) <> (b.plan_code IS NULL) OR (t.seats IS NULL) <> (b.seats IS NULL)
        OR (t.monthly_fee IS NULL) <> (b.monthly_fee IS NULL) OR (t.auto_renew IS NULL) <> (b.auto_renew IS NULL)
        OR (t.renews_on IS NULL) <> (b.renews_on IS NULL)) THEN 'null_only'
    ELSE 'unchanged' END
FROM pending b
LEFT JOIN silver_subscriptions t ON t.account_id = b.account_id AND t.line_no = b.line_no
GROUP BY b.account_id, b.line_no, b.plan_code, b.seats, b.monthly_fee, b.auto_renew, b.renews_on
