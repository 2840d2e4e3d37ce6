-- The subscriptions after a default upsert.
WITH pending AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, line_no) AS n_pending
    FROM (SELECT DISTINCT * FROM bronze_subscriptions)
    ANTI JOIN silver_subscriptions USING (account_id, line_no, plan_code, seats, monthly_fee, auto_renew, renews_on)
), judged AS (
    SELECT t.*, b AS incoming, (
        t.plan_code <> b.plan_code OR t.seats <> b.seats OR t.monthly_fee <> b.monthly_fee
        OR t.auto_renew <> b.auto_renew OR t.renews_on <> b.renews_on) IS TRUE AS changes
    FROM silver_subscriptions t
    LEFT JOIN pending b ON t.account_id = b.account_id AND t.line_no = b.line_no AND b.n_pending = 1
)
SELECT account_id, line_no,
    if(changes, incoming.plan_code, plan_code) AS plan_code,
    if(changes, incoming.seats, seats) AS seats,
    if(changes, incoming.monthly_fee, monthly_fee) AS monthly_fee,
    if(changes, incoming.auto_renew, auto_renew) AS auto_renew,
    if(changes, incoming.renews_on, renews_on) AS renews_on,
    created_date, if(changes, TIMESTAMPTZ '2024-06-01 00:00:00+00', updated_date) AS updated_date, jobrunid
FROM judged
UNION ALL
SELECT account_id, line_no, plan_code, seats, monthly_fee, auto_renew, renews_on,
    TIMESTAMPTZ '2024-06-01 00:00:00+00', TIMESTAMPTZ '2024-06-01 00:00:00+00', 20240601
FROM pending ANTI JOIN silver_subscriptions USING (account_id, line_no)
