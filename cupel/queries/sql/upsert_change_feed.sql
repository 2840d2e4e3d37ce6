-- The rows that a default upsert adds to and removes from the subscriptions.
WITH pending AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, line_no) AS n_pending
    FROM (SELECT DISTINCT * FROM bronze_subscriptions)
    ANTI JOIN silver_subscriptions USING (account_id, line_no, plan_code, seats, monthly_fee, auto_renew, renews_on)
), updates AS (
    SELECT t AS stored, b AS incoming
    FROM silver_subscriptions t
    JOIN pending b ON t.account_id = b.account_id AND t.line_no = b.line_no AND b.n_pending = 1
    WHERE t.plan_code <> b.plan_code OR t.seats <> b.seats OR t.monthly_fee <> b.monthly_fee
        OR t.auto_renew <> b.auto_renew OR t.renews_on <> b.renews_on
), feed AS (
    SELECT stored.*, 'removed' AS change FROM updates
    UNION ALL
    SELECT incoming.* EXCLUDE (n_pending),
        stored.created_date, TIMESTAMPTZ '2024-06-01 00:00:00+00', stored.jobrunid, 'added'
    FROM updates
    UNION ALL
    SELECT * EXCLUDE (n_pending),
        TIMESTAMPTZ '2024-06-01 00:00:00+00', TIMESTAMPTZ '2024-06-01 00:00:00+00', 20240601, 'added'
    FROM pending ANTI JOIN silver_subscriptions USING (account_id, line_no)
)
SELECT *, count(*) AS n_copies FROM feed GROUP BY ALL
