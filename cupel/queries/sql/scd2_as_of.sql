-- The account versions in force at the end of each reporting period.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date)
    FROM silver_accounts
), periods(as_of_date) AS (
    VALUES (DATE '2023-06-30'), (DATE '2023-12-31'), (DATE '2024-05-31')
)
SELECT as_of_date, account_id, account_name, tier, country, address, credit_limit, opened_on, start_date,
    if(account_id IS NULL, NULL, count(*) OVER (PARTITION BY as_of_date, account_id)) AS n_in_force
FROM periods JOIN dated ON start_date <= as_of_date AND (end_date IS NULL OR end_date > as_of_date)
