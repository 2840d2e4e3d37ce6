-- The accounts' history as it stood after 2024-03-31.
WITH kept AS (
    SELECT *, CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END
        > DATE '2024-03-31' AS reopens
    FROM silver_accounts
    WHERE start_date <= DATE '2024-03-31'
)
SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, start_date,
    if(reopens, 'null', end_date) AS end_date,
    if(reopens, 1, iscurrent) AS iscurrent,
    if(reopens, CAST(strftime(start_date, '%Y%m%d') AS INTEGER), jobrunid) AS jobrunid
FROM kept
