-- The accounts' history with the pending batch spliced in as the state of 2024-03-01.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM bronze_accounts)
    WHERE account_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY account_id) = 1
), judged AS (
    SELECT t.*, b AS incoming,
        start_date <= DATE '2024-03-01' AND (end_date IS NULL OR end_date > DATE '2024-03-01') AS in_force,
        in_force AND b.account_id IS NOT NULL
            AND (t.account_name, t.tier, t.country, t.address, t.credit_limit, t.opened_on)
                IS DISTINCT FROM (b.account_name, b.tier, b.country, b.address, b.credit_limit, b.opened_on) AS splits
    FROM dated t LEFT JOIN accepted b ON t.account_id = b.account_id
), fillers AS (
    SELECT *, DATE '2024-03-01' AS start_date,
        (SELECT min(t.start_date) FROM dated t WHERE t.account_id = b.account_id AND t.start_date > DATE '2024-03-01')
            AS end_date
    FROM accepted b ANTI JOIN (SELECT account_id FROM judged WHERE in_force) USING (account_id)
)
SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, start_date,
    if(splits, DATE '2024-03-01', end_date) AS end_date, if(splits, 0, iscurrent) AS iscurrent
FROM judged
WHERE NOT (splits AND start_date = DATE '2024-03-01')
UNION ALL
SELECT unnest(incoming), DATE '2024-03-01', end_date, iscurrent FROM judged WHERE splits
UNION ALL
SELECT *, if(end_date IS NULL, 1, 0) FROM fillers
