-- The columns that changed with each account version.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
)
SELECT account_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, start_date,
    concat_ws(',',
        if(account_name IS DISTINCT FROM lag(account_name) OVER versions, 'account_name', NULL),
        if(tier IS DISTINCT FROM lag(tier) OVER versions, 'tier', NULL),
        if(country IS DISTINCT FROM lag(country) OVER versions, 'country', NULL),
        if(address IS DISTINCT FROM lag(address) OVER versions, 'address', NULL),
        if(credit_limit IS DISTINCT FROM lag(credit_limit) OVER versions, 'credit_limit', NULL),
        if(opened_on IS DISTINCT FROM lag(opened_on) OVER versions, 'opened_on', NULL)
    ) AS changed_columns,
    CAST(start_date - lag(start_date) OVER versions AS INTEGER) AS days_since
FROM dated
WHERE account_id IS NOT NULL
WINDOW versions AS (
    PARTITION BY account_id
    ORDER BY start_date, end_date NULLS LAST,
        account_name NULLS FIRST, tier NULLS FIRST, country NULLS FIRST, address NULLS FIRST,
        credit_limit NULLS FIRST, opened_on NULLS FIRST)
QUALIFY version_no > 1
