-- The payments that an insert-only load appends.
SELECT *, TIMESTAMPTZ '2024-06-01 00:00:00+00' AS start_date, 20240601 AS jobrunid
FROM bronze_payments ANTI JOIN silver_payments USING (payment_id)
