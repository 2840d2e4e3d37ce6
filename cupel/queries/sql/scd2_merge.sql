-- The accounts' history after a default type 2 merge.
WITH pending AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS n_pending
    FROM (SELECT DISTINCT * FROM bronze_accounts)
    ANTI JOIN silver_accounts USING (account_id, account_name, tier, country, address, credit_limit, opened_on)
), judged AS (
    SELECT t.*, b AS incoming, t.iscurrent = 1 AND (
        t.account_name <> b.account_name OR t.tier <> b.tier OR t.country <> b.country
        OR t.address <> b.address OR t.credit_limit <> b.credit_limit OR t.opened_on <> b.opened_on) IS TRUE AS closes
    FROM silver_accounts t LEFT JOIN pending b ON t.account_id = b.account_id AND b.n_pending = 1
), inserted AS (
    SELECT unnest(incoming) FROM judged WHERE closes
    UNION ALL
    SELECT * FROM pending ANTI JOIN silver_accounts USING (account_id)
)
SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, start_date,
    if(closes, '2024-06-01', end_date) AS end_date,
    if(closes, 0, iscurrent) AS iscurrent,
    if(closes, 20240601, jobrunid) AS jobrunid
FROM judged
UNION ALL
SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, DATE '2024-06-01', 'null', 1, 20240601
FROM inserted
