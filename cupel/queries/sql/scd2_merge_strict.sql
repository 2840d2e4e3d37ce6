-- The accounts' history after a strict type 2 merge.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM bronze_accounts)
    WHERE account_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id) = 1
), judged AS (
    SELECT t.*, t.iscurrent = 1 AND b.account_id IS NOT NULL
        AND (t.account_name, t.tier, t.country, t.address, t.credit_limit, t.opened_on)
            IS DISTINCT FROM (b.account_name, b.tier, b.country, b.address, b.credit_limit, b.opened_on) AS closes
    FROM dated t LEFT JOIN accepted b ON t.account_id = b.account_id
)
SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, start_date,
    if(closes, DATE '2024-06-01', end_date) AS end_date,
    if(closes, 0, iscurrent) AS iscurrent,
    if(closes, 20240601, jobrunid) AS jobrunid
FROM judged
UNION ALL
SELECT *, DATE '2024-06-01', NULL, 1, 20240601
FROM accepted ANTI JOIN (SELECT account_id FROM judged WHERE iscurrent = 1 AND NOT closes) USING (account_id)
