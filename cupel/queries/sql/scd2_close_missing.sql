-- The current account versions that the pending full extract closes.
SELECT * REPLACE ('2024-06-01' AS end_date, 0 AS iscurrent, 20240601 AS jobrunid)
FROM silver_accounts t ANTI JOIN bronze_accounts USING (account_id)
WHERE t.iscurrent = 1 AND account_id IS NOT NULL AND (SELECT count(account_id) FROM bronze_accounts) > 0
