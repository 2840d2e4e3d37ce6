-- What a default type 2 merge would do with each distinct batch row.
WITH batch AS (
    SELECT DISTINCT * FROM bronze_accounts
), matched AS (
    SELECT b.*, bool_or(t.iscurrent = 1) AS equals_current
    FROM batch b
    LEFT JOIN silver_accounts t USING (account_id, account_name, tier, country, address, credit_limit, opened_on)
    GROUP BY ALL
), counted AS (
    SELECT *, count_if(equals_current IS NULL) OVER (PARTITION BY account_id) AS n_pending FROM matched
), live AS (
    SELECT * FROM silver_accounts WHERE iscurrent = 1
)
SELECT account_id, account_name, tier, country, address, credit_limit, opened_on, CASE
    WHEN account_id IS NULL THEN 'null_key'
    WHEN NOT EXISTS (FROM silver_accounts t WHERE t.account_id = b.account_id) THEN 'new_key'
    WHEN equals_current THEN 'unchanged'
    WHEN NOT equals_current THEN 'old_state'
    WHEN n_pending > 1 THEN 'conflict'
    WHEN NOT EXISTS (FROM live t WHERE t.account_id = b.account_id) THEN 'closed_key'
    WHEN EXISTS (FROM live t WHERE t.account_id = b.account_id AND (
        t.account_name <> b.account_name OR t.tier <> b.tier OR t.country <> b.country
        OR t.address <> b.address OR t.credit_limit <> b.credit_limit OR t.opened_on <> b.opened_on)) THEN 'changed'
    WHEN EXISTS (FROM live t WHERE t.account_id = b.account_id AND (
        (t.account_name IS NULL) <> (b.account_name IS NULL) OR (t.tier IS NULL) <> (b.tier IS NULL)
        OR (t.country IS NULL) <> (b.country IS NULL) OR (t.address IS NULL) <> (b.address IS NULL)
        OR (t.credit_limit IS NULL) <> (b.credit_limit IS NULL) OR (t.opened_on IS NULL) <> (b.opened_on IS NULL)))
        THEN 'null_only'
    ELSE 'unchanged' END AS outcome
FROM counted b
