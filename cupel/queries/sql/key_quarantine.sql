-- Every distinct batch subscription with the verdict on its key.
SELECT *, CASE
    WHEN account_id IS NULL OR line_no IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY account_id, line_no) > 1 THEN 'conflict'
    ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS n_copies FROM bronze_subscriptions GROUP BY ALL)
