-- The subscriptions after a strict upsert.
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM bronze_subscriptions)
    WHERE account_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id, line_no) = 1
), judged AS (
    SELECT t.*, b AS incoming, b.account_id IS NOT NULL
        AND (t.plan_code, t.seats, t.monthly_fee, t.auto_renew, t.renews_on)
            IS DISTINCT FROM (b.plan_code, b.seats, b.monthly_fee, b.auto_renew, b.renews_on) AS changes
    FROM silver_subscriptions t LEFT JOIN accepted b ON t.account_id = b.account_id AND t.line_no = b.line_no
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
FROM accepted ANTI JOIN silver_subscriptions USING (account_id, line_no)
